"""Find benchmark passages in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Both sides keep the minimum word n-gram hash in every sliding window. Two texts that share a whole window select
the same hash at the same offset in it, so joining on fingerprints misses no shared span. Each candidate pair is then
extended word by word in both directions, which makes the result exact regardless of hash collisions.

The texts are read once and never shuffled: only fingerprints that pass a bit filter of the benchmark leave a task.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from vigia.functions.expressions import or_zero
from vigia.llm.batches import Words, as_bytes, to_struct_array, sliced_udf
from vigia.llm.bit_filter import bit_filter, might_contain
from vigia.llm.corpus import document_key, with_document_key, extract_words
from vigia.operators.joins import broadcast_if_small
from vigia.operators.ranking import preceding_rows_window, cumulative_window
from vigia.session import materialize

SPAN_WORDS = 13
NGRAM_WORDS = 8
CONTAMINATION_THRESHOLD_PCT = 5

_FINGERPRINT_SCHEMA = (
    "struct<n_words: bigint,"
    " anchors: array<struct<span: int, fingerprint: bigint, position: bigint, before: string, after: string>>>"
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _winnow(
    words: Words, word_hashes: np.ndarray, span: int, gram_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of the minimum-hash n-gram in every ``span``-word window of a text."""
    if len(word_hashes) < span:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    hashes = np.zeros(len(word_hashes) - gram_words + 1, np.uint64)
    for offset in range(gram_words):
        hashes = hashes * _HASH_MULTIPLIER + word_hashes[offset : offset + len(hashes)]
    window_starts = np.arange(len(word_hashes) - span + 1)
    within_text = (
        window_starts + span <= np.repeat(words.bounds[1:], words.counts)[window_starts]
    )
    min_positions = window_starts + sliding_window_view(
        hashes, span - gram_words + 1
    ).argmin(axis=1)
    positions = np.flatnonzero(np.bincount(min_positions[within_text]))
    return positions, hashes[positions].view(np.int64)


def _fingerprint(
    texts: pa.Array,
    spans: Sequence[int],
    gram_words: int,
    filter_bits: np.ndarray | None = None,
) -> pa.Array:
    """Return each text's word count and anchors: fingerprints with the surrounding words that a span could cover."""
    words = Words.of(texts)
    encoded = words.values.dictionary_encode()
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, as_bytes(encoded.dictionary)), np.uint64
    )[encoded.indices.to_numpy()]
    anchor_positions, anchors = [], []
    for span in spans:
        positions, fingerprints = _winnow(
            words, word_hashes, span, min(gram_words, span)
        )
        if filter_bits is not None:
            is_candidate = might_contain(fingerprints, filter_bits)
            positions = positions[is_candidate]
            fingerprints = fingerprints[is_candidate]
        text_indices = words.text_of(positions)
        text_starts = words.bounds[text_indices]
        text_ends = words.bounds[text_indices + 1]
        anchor_positions.append(positions)
        anchors.append(
            to_struct_array(
                span=np.full(len(positions), span, np.int32),
                fingerprint=fingerprints,
                position=positions - text_starts,
                before=words.phrases(
                    np.maximum(text_starts, positions - max(span - gram_words, 0)),
                    positions,
                ),
                after=words.phrases(positions, np.minimum(text_ends, positions + span)),
            )
        )
    return to_struct_array(
        n_words=words.counts,
        anchors=words.per_text(
            np.concatenate(anchor_positions), pa.concat_arrays(anchors)
        ),
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the number of leading words that two arrays have in common."""
    matches = F.zip_with(
        left, right, lambda x, y: F.coalesce((x == y) & (x != ""), F.lit(False))
    )
    return F.array_position(F.array_append(matches, False), False) - 1


def _extend_hits(document_anchors: DataFrame, item_anchors: DataFrame) -> DataFrame:
    """Join on fingerprints and extend each match to the word range ``[start, end)`` shared by document and item."""
    items = item_anchors.withColumnsRenamed(
        {"before": "item_before", "after": "item_after"}
    )
    n_before = _common_prefix_length(
        F.reverse(F.split("before", " ")), F.reverse(F.split("item_before", " "))
    )
    n_after = _common_prefix_length(F.split("after", " "), F.split("item_after", " "))
    return (
        document_anchors.join(broadcast_if_small(items), ["span", "fingerprint"])
        .withColumns(
            {"start": F.col("position") - n_before, "end": F.col("position") + n_after}
        )
        .filter(F.col("end") - F.col("start") >= F.col("span"))
        .select("document", "item_id", "start", "end")
        .distinct()
    )


def _merge_hits(hits: DataFrame) -> DataFrame:
    """Merge each document's hits into disjoint ``spans`` and collect the matching item ids."""
    previous_max_end = F.max("end").over(
        preceding_rows_window(["document"], "start", "end", "item_id")
    )
    passage_id = F.count_if("after_gap").over(
        cumulative_window(["document"], "start", "end", "item_id")
    )
    return (
        hits.withColumn("after_gap", F.col("start") > previous_max_end)
        .withColumn("passage", passage_id)
        .groupBy("document", "passage")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.collect_set("item_id").alias("item_ids"),
        )
        .groupBy("document")
        .agg(
            F.sum(F.col("end") - F.col("start")).alias("n_hit"),
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias(
                "item_ids"
            ),
        )
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    span_words: int = SPAN_WORDS,
    gram_words: int = NGRAM_WORDS,
    percent: int = CONTAMINATION_THRESHOLD_PCT,
) -> DataFrame:
    """Compute the overlap of each row of ``documents`` (doc_id, text) with the ``benchmark`` (item_id, text).

    A word is a hit if it is part of ``span_words`` consecutive words that also appear in an item, or of a full match
    of a shorter item. Returns ``document``, ``doc_id``, ``n_words``, ``n_hit``, the ``spans`` of hits (zero-based, end
    exclusive), the sorted ``item_ids``, and ``contaminated``: true if there are hits and they make up at least
    ``percent`` percent of the words. ``gram_words`` only trades the number of fingerprints against false-positive
    candidates; it never changes the result.

    Null texts, empty texts and empty tables match nothing, on either side. Long texts are not truncated. Duplicate
    rows and rows with a null ``doc_id`` each get a result. An item with a null ``item_id`` produces hits but is not
    listed, and a duplicate id is listed once. Other columns are ignored.
    """
    items = benchmark.select(
        "item_id",
        "text",
        F.least(F.size(extract_words("text")), F.lit(span_words)).alias("own_span"),
    )
    span_rows = items.select("own_span").distinct().collect()
    spans = sorted({span_words, *(row.own_span for row in span_rows if row.own_span)})
    item_udf = sliced_udf(
        _FINGERPRINT_SCHEMA, lambda texts: _fingerprint(texts, spans, gram_words)
    )
    item_anchors = materialize(
        items.select("item_id", "own_span", F.inline(item_udf("text").anchors))
        .filter(F.col("span") == F.col("own_span"))
        .drop("own_span", "position")
        .distinct()
    )

    broadcast_filter = documents.sparkSession.sparkContext.broadcast(
        bit_filter(item_anchors.select("fingerprint"))
    )
    document_udf = sliced_udf(
        _FINGERPRINT_SCHEMA,
        lambda texts: _fingerprint(texts, spans, gram_words, broadcast_filter.value),
    )
    fingerprinted = materialize(
        documents.select(document_key(), document_udf("text").alias("text"))
    )
    hits = _extend_hits(
        fingerprinted.select("document", F.inline("text.anchors")), item_anchors
    )

    n_hit = or_zero(F.col("n_hit"))
    return fingerprinted.join(_merge_hits(hits), "document", "left").select(
        "document",
        "document.doc_id",
        "text.n_words",
        n_hit.alias("n_hit"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= percent * F.col("text.n_words"))).alias(
            "contaminated"
        ),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows of ``documents`` that ``find_contamination`` flags as contaminated, keeping all columns."""
    contaminated = (
        find_contamination(documents, benchmark, **options)
        .filter("contaminated")
        .select("document")
        .distinct()
    )
    return (
        with_document_key(documents)
        .join(broadcast_if_small(contaminated), "document", "left_anti")
        .select("row.*")
    )
