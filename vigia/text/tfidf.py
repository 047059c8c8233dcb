"""TF-IDF vectors of cleaned titles.

Alerts produce many duplicate titles, so each distinct text is processed once, weighted by its incident
count (``peso``) and keyed by its lowest ticket number. MLlib's vectorisers are not used because they
support neither row weights nor sublinear term frequency scaling.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.operators.ranking import top
from vigia.session import checkpoint, ensure_parallelism
from vigia.text.cleaning import with_clean_words

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VOCABULARY_SIZE = 30_000

# N-gram extraction needs a few hundred bytes of memory per byte of text, so tasks work in chunks of about this size.
_SLICE_BYTES = 1 << 18


def _chunk_slices(texts: pa.Array) -> list[slice]:
    chunk_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // _SLICE_BYTES
    return [
        slice(*bounds)
        for bounds in pairwise(
            [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(texts)]
        )
    ]


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.arange(lengths.sum()) + (starts - lengths.cumsum() + lengths).repeat(
        lengths
    )


@dataclass(frozen=True)
class NgramConfig:
    """N-gram type, size range and document frequency limits, counted in incidents."""

    shortest: int
    longest: int
    of_characters: bool = False
    min_incidents: int = 2
    max_incidents_pct: int = 98

    def terms(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return parallel arrays of text indices and n-grams for cleaned ``texts``, including duplicates.

        Character n-grams stay within words, which are padded with a space on both sides.
        """
        text_bytes = np.frombuffer(
            f" {' '.join(texts.to_pylist())} ".encode(), np.uint8
        )
        starts, ends = (
            (np.flatnonzero(np.diff(text_bytes == ord(" "))) + 1).reshape(-1, 2).T
        )
        text_ids = np.searchsorted(
            np.cumsum(pc.binary_length(texts).to_numpy() + 1), starts
        )

        def get_spans(n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            if self.of_characters:
                counts = np.maximum(ends - starts + 3 - n, 0)
                return (
                    text_ids.repeat(counts),
                    _concat_ranges(starts - 1, counts),
                    np.full(counts.sum(), n),
                )
            first_word = np.flatnonzero(
                text_ids[n - 1 :] == text_ids[: max(len(text_ids) - n + 1, 0)]
            )
            return (
                text_ids[first_word],
                starts[first_word],
                ends[first_word + n - 1] - starts[first_word],
            )

        ngram_text_ids, offsets, lengths = map(
            np.concatenate, zip(*map(get_spans, range(self.shortest, self.longest + 1)))
        )
        buffers = map(
            pa.py_buffer,
            (
                np.append(0, lengths.cumsum()),
                text_bytes[_concat_ranges(offsets, lengths)],
            ),
        )
        return ngram_text_ids, pa.LargeStringArray.from_buffers(
            len(ngram_text_ids), *buffers
        ).cast(pa.string())


NGRAM_CONFIGS = {
    "word_1_2": NgramConfig(1, 2),
    "word_1_3": NgramConfig(1, 3),
    "char_3_5": NgramConfig(
        3, 5, of_characters=True, min_incidents=3, max_incidents_pct=100
    ),
}


def documents(incidents: DataFrame) -> DataFrame:
    """Add the cleaned title as ``texto``, dropping incidents with no words left after cleaning."""
    cleaned = with_clean_words(incidents).filter("size(words) > 0")
    return cleaned.select(*incidents.columns, F.array_join("words", " ").alias("texto"))


def deduplicate_titles(
    incidents: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate incidents by raw title within each group, so that each title is cleaned only once."""
    grouped = incidents.groupBy("descricao_resumida", *group_cols)
    return ensure_parallelism(
        checkpoint(
            grouped.agg(F.count("*").alias("peso"), F.min("numero").alias("numero"))
        )
    )


def deduplicate_texts(cleaned: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Deduplicate ``documents`` by text and group, summing ``peso`` and keeping the lowest-numbered ticket's title."""
    deduplicated = cleaned.groupBy("texto", *group_cols).agg(
        F.sum("peso").alias("peso"),
        F.min("numero").alias("numero"),
        F.min_by("descricao_resumida", "numero").alias("descricao"),
    )
    return ensure_parallelism(checkpoint(deduplicated))


def _count_terms(
    text_ids: np.ndarray, term_ids: np.ndarray, num_terms: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text ID, term ID and count of each distinct (text, term) pair, sorted by text and term."""
    pair_keys, counts = np.unique(text_ids * num_terms + term_ids, return_counts=True)
    return *np.divmod(pair_keys, num_terms), counts


def learn_vocabulary(texts: DataFrame, ngram_config: NgramConfig) -> DataFrame:
    """Return the most frequent terms with their zero-based ``indice`` and smoothed ``idf``."""

    def count_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[chunk_slice]
            for batch in batches
            for chunk_slice in _chunk_slices(batch["texto"])
        ):
            text_ids, terms = ngram_config.terms(chunk["texto"])
            encoded = terms.dictionary_encode()
            text_ids, term_ids, counts = _count_terms(
                text_ids, encoded.indices.to_numpy(), len(encoded.dictionary)
            )
            weights = chunk["peso"].to_numpy().astype(np.int64)[text_ids]
            sums = np.zeros((2, len(encoded.dictionary)), int)
            np.add.at(sums[0], term_ids, weights * counts)
            np.add.at(sums[1], term_ids, weights)
            yield pa.record_batch(
                [encoded.dictionary, *sums], ["termo", "occurrences", "incidents"]
            )

    weight = F.col("peso")
    doc_freq = F.col("incidents")
    num_docs = F.col("total")
    term_stats = (
        texts.select("texto", "peso")
        .mapInArrow(
            count_frequencies, "termo string, occurrences bigint, incidents bigint"
        )
        .groupBy("termo")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum(doc_freq).alias("incidents"),
        )
        .withColumn("total", texts.agg(F.sum(weight)).scalar())
        .filter(doc_freq >= ngram_config.min_incidents)
        .filter(100 * doc_freq <= ngram_config.max_incidents_pct * num_docs)
    )
    vocab_cols = [
        (F.col("posicao") - 1).alias("indice"),
        (1 + F.ln((1 + num_docs) / (1 + doc_freq))).alias("idf"),
    ]
    return checkpoint(
        top(term_stats, VOCABULARY_SIZE, [F.desc("occurrences"), "termo"]).select(
            "termo", *vocab_cols
        )
    )


def with_tfidf_vector(
    texts: DataFrame, ngram_config: NgramConfig, vocabulary: DataFrame
) -> DataFrame:
    """Add ``features``, an L2-normalised sparse MLlib vector that is empty if no term is in the vocabulary.

    Term frequency is log-scaled so that a pasted log does not dominate the rest of the title. The
    vocabulary is bounded in size and broadcast, which avoids shuffling terms.
    """
    sorted_vocab = vocabulary.toArrow().sort_by("indice")
    broadcast_vocab = texts.sparkSession.sparkContext.broadcast(
        (sorted_vocab["termo"].combine_chunks(), sorted_vocab["idf"].to_numpy())
    )

    def vectorise_chunk(chunk: pa.Array) -> pa.Array:
        vocab_terms, idf = broadcast_vocab.value
        text_ids, terms = ngram_config.terms(chunk)
        term_ids = pc.index_in(terms, vocab_terms).fill_null(-1).to_numpy()
        text_ids, term_ids, counts = _count_terms(
            text_ids[term_ids >= 0], term_ids[term_ids >= 0], len(vocab_terms)
        )
        tfidf = (1 + np.log(counts)) * idf[term_ids]
        tfidf /= np.sqrt(np.bincount(text_ids, tfidf**2))[text_ids]
        offsets = pa.array(
            np.searchsorted(text_ids, np.arange(len(chunk) + 1)), pa.int32()
        )
        type_and_size = [
            np.zeros(len(chunk), np.int8),
            np.full(len(chunk), max(len(vocab_terms), 1), np.int32),
        ]
        arrays = [
            pa.ListArray.from_arrays(offsets, values)
            for values in (term_ids.astype(np.int32), tfidf)
        ]
        return pa.StructArray.from_arrays(
            [*type_and_size, *arrays], ["type", "size", "indices", "values"]
        )

    @F.arrow_udf(VectorUDT())
    def vectorise_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                vectorise_chunk(batch[chunk_slice])
                for chunk_slice in _chunk_slices(batch)
            ]
        )

    return texts.withColumn("features", vectorise_batch("texto"))


def vector_entries() -> list[Column]:
    """Unpack the sparse vector ``features`` into the array columns ``indices`` and ``valores``."""
    vector = F.unwrap_udt("features")
    return [vector["indices"].alias("indices"), vector["values"].alias("valores")]


def vectorise(
    texts: DataFrame,
    ngram_config: NgramConfig,
    vocabulary: DataFrame,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return each text's vector from ``with_tfidf_vector`` as the arrays ``indices`` and ``valores``."""
    return with_tfidf_vector(texts, ngram_config, vocabulary).select(
        *group_cols, "numero", "peso", *vector_entries()
    )
