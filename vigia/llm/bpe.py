"""Encode and decode text columns with a byte-level BPE tokenizer file, using streaming transducers.

Each task splits its texts into words, deduplicates them, and streams their pre-tokens through the merge transducer.
Latin words are normalised and pre-tokenized here. All others use the file's rules via the ``tokenizers`` library, whose
Unicode version differs from Python's. No shuffle is required.
"""

import json
import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from tokenizers import Tokenizer

from vigia.functions.expressions import ColumnOrName
from vigia.llm.batches import as_bytes, to_struct_array, sliced_udf
from vigia.llm.transducers import BOUNDARY, MergeTransducer, TextDecoder

_SYMBOLS_PER_BLOCK = 1 << 19
_IDS_PER_STEP = 4096

# Default byte-level pre-tokenization pattern, used unless the tokenizer file defines its own.
_DEFAULT_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Supported normalisers, and a pattern for the words where they can only affect case.
_LOWERCASE = {"type": "Lowercase"}
_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    _LOWERCASE,
]
_LATIN_WORD = r"^ ?[\x{21}-\x{7E}\x{A1}-\x{24F}]+$"

# Byte-level vocabularies map these bytes to themselves, and all others to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = dict(
    enumerate(
        (byte for byte in range(256) if byte not in _PRINTABLE_BYTES), start=0x100
    )
)


def _token_to_bytes(spelling: str) -> bytes:
    return spelling.translate(_CODE_POINT_TO_BYTE).encode("latin-1")


def _steps(component: dict | None, sequence_key: str) -> list[dict]:
    return component.get(sequence_key, [component]) if component else []


def _concat_lists(lists: pa.ListArray, bounds: np.ndarray | pa.Array) -> pa.ListArray:
    """Concatenate the ``lists`` between each pair of consecutive ``bounds``."""
    return pa.ListArray.from_arrays(lists.offsets.take(bounds), lists.values)


def _split_words(parts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Return the words in ``parts``, with their leading whitespace, and the index of each part's first word.

    Splits before a space or newline that follows a visible character, based on a two-byte lookbehind. Neither
    pre-tokens nor normalisation can cross such a boundary.
    """
    data = np.frombuffer(b"".join(parts), np.uint8)
    starts = np.cumsum([0, *map(len, parts)])
    space_offsets = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    last_byte = data[space_offsets - 1]
    second_last_byte = data[space_offsets - 2]
    # In UTF-8, non-ASCII whitespace has one of these values as its second-to-last byte.
    follows_visible = (last_byte > 0x20) & (
        (last_byte < 0x7F) | ~np.isin(second_last_byte, [0x80, 0x81, 0x9A, 0xC2])
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_offsets[follows_visible]] = is_boundary[starts] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    ), offsets.searchsorted(starts)


class Encoder:
    """Converts texts to token ids. No state is kept between calls."""

    def __init__(self, config: dict):
        model = config["model"]
        ids = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self.transducer = MergeTransducer(
            [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        )
        alphabet = sorted(
            map(chr, [*_PRINTABLE_BYTES, *_CODE_POINT_TO_BYTE]), key=_token_to_bytes
        )
        self._inner, self._last = (
            np.array([ids[byte + end] for byte in alphabet], np.int32)
            for end in ("", suffix)
        )
        self._special = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._at_special = re.compile(
            b"(%b)" % (b"|".join(map(re.escape, longest_first)) or b"(?!)")
        )

        preprocessing_config = config | {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._rules = Tokenizer.from_str(json.dumps(preprocessing_config))
        self._fold = (
            str.lower
            if _LOWERCASE in _steps(config["normalizer"], "normalizers")
            else str
        )
        splitter = _steps(config["pre_tokenizer"], "pretokenizers")[0]
        self._split = regex.compile(
            splitter["pattern"]["Regex"] if "pattern" in splitter else _DEFAULT_SPLIT
        ).findall

    def _by_the_file(self, word: str) -> list[bytes]:
        normalised = (
            self._rules.normalizer.normalize_str(word)
            if self._rules.normalizer
            else word
        )
        return [
            _token_to_bytes(pretoken)
            for pretoken, _ in self._rules.pre_tokenizer.pre_tokenize_str(normalised)
        ]

    def _pieces(self, words: pa.Array) -> pa.ListArray:
        flagged = zip(
            words.to_numpy(False),
            pc.match_substring_regex(words, _LATIN_WORD).to_numpy(False).tolist(),
        )
        pretokens = [
            self._split(self._fold(word)) if is_latin else self._by_the_file(word)
            for word, is_latin in flagged
        ]
        return pa.array(pretokens, pa.list_(pa.binary()))

    def _symbols(self, pretokens: pa.Array) -> Iterator[np.ndarray]:
        """Yield the bytes of ``pretokens`` as blocks of symbol ids, with a ``BOUNDARY`` after each pre-token."""
        data = np.frombuffer(b"".join(pretokens.to_numpy(False)), np.uint8)
        ends = np.cumsum(pc.binary_length(pretokens).to_numpy())
        for start in range(0, len(data), _SYMBOLS_PER_BLOCK):
            block = data[start : start + _SYMBOLS_PER_BLOCK]
            boundaries = ends[(ends > start) & (ends <= start + len(block))] - start
            symbols = self._inner[block]
            symbols[boundaries - 1] = self._last[block[boundaries - 1]]
            yield np.insert(symbols, boundaries, BOUNDARY)

    def _encode_plain(self, parts: list[bytes]) -> pa.ListArray:
        words, part_offsets = _split_words(parts)
        words = words.dictionary_encode()
        word_pretokens = self._pieces(words.dictionary)
        pretokens = word_pretokens.values.dictionary_encode()
        ids = np.concatenate(
            list(self.transducer.tokens(self._symbols(pretokens.dictionary)))
        )
        bounds = np.flatnonzero(ids == BOUNDARY)
        ids_per_pretoken = pa.ListArray.from_arrays(
            np.append(0, bounds - np.arange(len(bounds))), ids[ids != BOUNDARY]
        )
        ids_per_word = _concat_lists(
            ids_per_pretoken.take(pretokens.indices), word_pretokens.offsets
        )
        return _concat_lists(ids_per_word.take(words.indices), part_offsets)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Special token strings in the input are encoded as special tokens."""
        split_texts = [self._at_special.split(text) for text in as_bytes(texts)]
        plain = self._encode_plain(
            [part for parts in split_texts for part in parts[::2]]
        )
        special = pa.array(
            [[self._special[part]] for parts in split_texts for part in parts[1::2]],
            plain.type,
        )
        is_special = [i % 2 for parts in split_texts for i in range(len(parts))]
        ordered_ids = pa.concat_arrays([plain, special]).take(
            np.argsort(np.argsort(is_special, kind="stable"))
        )
        return _concat_lists(ordered_ids, np.cumsum([0, *map(len, split_texts)]))


def _decode_all(id_lists: pa.Array, decoder: TextDecoder) -> pa.Array:
    ends = np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
    texts = []
    for ids in np.split(id_lists.flatten().fill_null(-1).to_numpy(), ends)[:-1]:
        chunks = [
            decoder.feed(ids[start : start + _IDS_PER_STEP])
            for start in range(0, len(ids), _IDS_PER_STEP)
        ]
        texts.append("".join([*chunks, decoder.finish()]).encode())
    return pa.array(texts, pa.string())


def _round_trip(texts: pa.Array, encoder: Encoder, decoder: TextDecoder) -> pa.Array:
    ids = encoder.encode(texts)
    return to_struct_array(token_ids=ids, decoded=_decode_all(ids, decoder))


def _is_supported_tokenizer(config: dict) -> bool:
    model = config["model"]
    pretokenizers = _steps(config["pre_tokenizer"], "pretokenizers")
    pretokenizer_specs = [
        (step["type"], step.get("invert", step.get("use_regex")))
        for step in pretokenizers
    ]
    return (
        model["type"] == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and all(
            step in _NORMALISERS for step in _steps(config["normalizer"], "normalizers")
        )
        and pretokenizer_specs
        in ([("ByteLevel", True)], [("Split", True), ("ByteLevel", False)])
        and not pretokenizers[-1]["add_prefix_space"]
        and all(
            step["type"] == "ByteLevel"
            for step in _steps(config["decoder"], "decoders")
        )
    )


@dataclass(frozen=True)
class BpeTokenizer:
    """A byte-level BPE tokenizer. Its JSON config is serialised with the tasks, so executors do not need the file.

    All three column functions operate row by row on complete values of any length, and treat null as empty.
    """

    source: str

    @classmethod
    def load(cls, filename: str, directory: str | None = None) -> "BpeTokenizer":
        """Load ``filename`` from ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        source = Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text(
            encoding="utf-8"
        )
        if not _is_supported_tokenizer(json.loads(source)):
            raise ValueError(f"{filename} is not a plain byte-level BPE tokenizer.")
        return cls(source)

    def with_special_tokens(self, tokens: Sequence[str]) -> "BpeTokenizer":
        """Return a copy whose special tokens are replaced by ``tokens``, each assigned a new id."""
        config = json.loads(self.source)
        max_id = max(
            [
                *config["model"]["vocab"].values(),
                *(token["id"] for token in config["added_tokens"]),
            ]
        )
        added_tokens = [
            {"id": token_id, "content": token}
            for token_id, token in enumerate(tokens, start=max_id + 1)
        ]
        return BpeTokenizer(json.dumps(config | {"added_tokens": added_tokens}))

    def encoder(self) -> Encoder:
        return Encoder(json.loads(self.source))

    def decoder(self, readable: bool = False) -> TextDecoder:
        """Build a decoder. If the config defines none, it emits space-separated raw tokens unless ``readable``."""
        config = json.loads(self.source)
        vocab = config["model"]["vocab"]
        suffix = config["model"].get("end_of_word_suffix") or " "
        special_tokens = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        if not (readable or config["decoder"]):
            return TextDecoder(
                {token_id: token.encode() for token, token_id in vocab.items()}
                | special_tokens,
                b" ",
            )
        id_to_bytes = {
            token_id: _token_to_bytes(token.replace(suffix, " "))
            for token, token_id in vocab.items()
        }
        return TextDecoder(id_to_bytes | special_tokens, b"")

    def encode(self, text: ColumnOrName) -> Column:
        """Encode ``text`` as token ids, without adding special tokens, truncating or padding."""
        return sliced_udf(
            "array<int>", lambda texts, encoder: encoder.encode(texts), self.encoder
        )(text)

    def decode(self, token_ids: ColumnOrName, readable: bool = False) -> Column:
        """Decode ``token_ids`` to text, including special tokens. Null and unknown ids are skipped."""
        return sliced_udf("string", _decode_all, lambda: self.decoder(readable))(
            token_ids
        )

    def round_trip(self, text: ColumnOrName) -> Column:
        """Return a struct of ``token_ids`` and their ``decoded`` text, computed in a single Python UDF."""
        return_type = "struct<token_ids: array<int>, decoded: string>"
        return sliced_udf(return_type, _round_trip, self.encoder, self.decoder)(text)
