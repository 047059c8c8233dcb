"""Process Arrow batches in slices within a task, keeping memory usage independent of the batch size."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_SIZE = 1 << 22

# Translation table that lowercases word bytes and maps all other bytes to zero.
_WORD_BYTES = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0 for byte in range(256)
).lower()


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Yield slices of about ``SLICE_SIZE`` bytes (strings) or elements (lists). Individual values are never split."""
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    slice_ids = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // SLICE_SIZE
    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(values)]
    ):
        yield values[start:end]


def sliced_udf(
    return_type: str, func: Callable[..., pa.Array], *loaders: Callable
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` with each slice and the results of ``loaders``, run once per task."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        resources = []
        for batch in batches:
            resources = resources or [load() for load in loaders]
            for values in iter_slices(batch):
                yield func(values, *resources)

    return F.arrow_udf(process_batches, return_type)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert each string to UTF-8 bytes, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Group consecutive ``values`` into lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


@dataclass(frozen=True)
class Words:
    """A flat array of the words in a batch of texts, tokenized the same way as ``corpus.extract_words``.

    The words of text ``i`` are ``values[bounds[i]:bounds[i + 1]]``. ``source`` holds the original texts, each
    preceded by a newline, and ``offsets`` holds the starting byte offset of each word in ``source``.
    """

    values: pa.Array
    bounds: np.ndarray
    source: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        encoded = as_bytes(texts)
        source = b"\n".join([b"", *encoded, b""])
        lowered = np.frombuffer(source.translate(_WORD_BYTES), np.uint8)
        word_mask = lowered != 0
        starts, ends = (np.flatnonzero(np.diff(word_mask)) + 1).reshape(-1, 2).T
        value_offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
        values = pa.StringArray.from_buffers(
            len(starts), pa.py_buffer(value_offsets), pa.py_buffer(lowered[word_mask])
        )
        bounds = np.searchsorted(
            starts, np.cumsum([0, *(len(text) + 1 for text in encoded)])
        )
        return cls(values, bounds, source, starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Map each word index to the index of the text that contains it."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Join the words in each ``[start, end)`` range with spaces."""
        return pc.binary_join(
            to_list_array(
                self.values.take(concat_ranges(starts, ends - starts)), ends - starts
            ),
            " ",
        )

    def per_text(self, word_indices: np.ndarray, matches: pa.Array) -> pa.ListArray:
        """Group the ``matches`` at ``word_indices`` into one list per text, ordered by word position."""
        lengths = np.bincount(
            self.text_of(word_indices), minlength=len(self.bounds) - 1
        )
        return to_list_array(
            matches.take(np.argsort(word_indices, kind="stable")), lengths
        )
