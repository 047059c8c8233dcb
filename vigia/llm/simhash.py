"""Near-duplicate detection with SimHash (Charikar, 2002) and covering locality-sensitive hashing (Pagh, 2016).

A covering family is a set of bit masks such that, for any two fingerprints within a Hamming radius, at least one
mask excludes every differing bit. The pair collides in that mask's bucket, so there are no false negatives.

Only distinct fingerprints are bucketed. An oversized bucket is never collected: it is split with another covering
family over the bits outside its mask. Each bucket emits one edge per member rather than all pairs.
"""

from collections.abc import Iterable
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from vigia.functions.expressions import ColumnOrName
from vigia.llm.batches import as_bytes, to_list_array, sliced_udf
from vigia.llm.components import component_roots
from vigia.llm.corpus import document_key, with_document_key
from vigia.operators.joins import broadcast_if_small, join_skewed
from vigia.operators.ranking import top
from vigia.session import checkpoint

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
MAX_BUCKET_ROWS = 512

_BITS = 64
_SEED = 42


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), ">u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.int32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
    )


def simhash(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a signed 64-bit SimHash: the bits set in more than half of the word shingles' XXH64 hashes.

    Words are split on ASCII whitespace and only ASCII letters are lowercased. A text shorter than one shingle is
    treated as a single shingle. Null or blank text has fingerprint zero.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(encoded, shingle_words)
                for encoded in as_bytes(texts)
            ],
            pa.int64(),
        )

    return sliced_udf("bigint", fingerprint_batch)(text)


def build_covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Build masks extending ``base_mask`` such that any ``radius`` other bits are all excluded by at least one mask.

    Each free bit gets a nonzero label of ``radius + 1`` bits, and mask ``v`` contains the bits whose label has an odd
    dot product with ``v``. For any ``radius`` labels, some ``v`` is orthogonal to all of them. Assigning the unit
    vectors first ensures that every mask gains a bit as long as more than ``radius`` bits are free.
    """
    labels = sorted(range(1, 2 << radius), key=int.bit_count)
    bit_values = [*(1 << bit for bit in range(_BITS - 1)), -1 << _BITS - 1]
    free_bits = [value for value in bit_values if not value & base_mask]
    return [
        base_mask
        | sum(
            bit
            for i, bit in enumerate(free_bits)
            if (labels[i % len(labels)] & vector).bit_count() % 2
        )
        for vector in labels
    ]


def _find_bucket_roots(members: np.ndarray, radius: int) -> np.ndarray:
    """Map each fingerprint in a bucket to the first member of its connected component at Hamming ``radius``."""
    adjacency = np.bitwise_count((members[:, None] ^ members).view(np.uint64)) <= radius
    roots = adjacency.argmax(axis=1)
    while not np.array_equal(
        roots, next_roots := np.where(adjacency, roots, len(members)).min(axis=1)
    ):
        roots = next_roots[next_roots]
    return members[roots]


def _find_bucket_edges(buckets: DataFrame, radius: int) -> DataFrame:
    def find_roots(batch: pa.Array) -> pa.Array:
        lengths = batch.value_lengths().to_numpy()
        members = np.split(batch.flatten().to_numpy(), np.cumsum(lengths)[:-1])
        return to_list_array(
            np.concatenate([_find_bucket_roots(bucket, radius) for bucket in members]),
            lengths,
        )

    grouped = buckets.groupBy("mask", "bucket").agg(
        F.sort_array(F.collect_list("fingerprint")).alias("member")
    )
    with_roots = grouped.withColumn(
        "root", sliced_udf("array<bigint>", find_roots)("member")
    )
    return with_roots.select(F.inline(F.arrays_zip("member", "root")))


def _assign_mask_buckets(df: DataFrame, masks: Iterable[int], radius: int) -> DataFrame:
    """Assign each fingerprint to one bucket per mask that refines its current ``mask``."""
    map_entries = (
        f"{mask}L, array({', '.join(f'{child_mask}L' for child_mask in build_covering_masks(radius, mask))})"
        for mask in masks
    )
    exploded = df.select(
        "fingerprint",
        F.explode(F.expr(f"map({', '.join(map_entries)})[mask]")).alias("mask"),
    )
    return exploded.withColumn("bucket", F.col("fingerprint").bitwiseAND(F.col("mask")))


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    radius: int = MAX_DISTANCE,
    bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Return edges spanning the exact connected components of distinct ``fingerprints`` at Hamming ``radius``.

    Buckets larger than ``bucket_rows`` are split. Each split roughly halves the free bits, so at most three are needed.
    """
    pending, masks, edges = (
        fingerprints.select("fingerprint", F.lit(0).cast("bigint").alias("mask")),
        [0],
        [],
    )
    needs_split = (F.col("count") > bucket_rows) & (
        _BITS - F.bit_count("mask") > radius
    )
    while masks:
        bucketed = _assign_mask_buckets(pending, masks, radius)
        counts = bucketed.groupBy("mask", "bucket").count().filter(F.col("count") > 1)
        candidate_buckets = broadcast_if_small(
            counts.select("mask", "bucket", needs_split.alias("crowded"))
        )
        members = checkpoint(bucketed.join(candidate_buckets, ["mask", "bucket"]))
        edges.append(_find_bucket_edges(members.filter(~F.col("crowded")), radius))
        pending = members.filter("crowded")
        masks = [row.mask for row in pending.select("mask").distinct().collect()]
    return reduce(DataFrame.union, edges)


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Assign each row of ``documents`` (doc_id, text) to a group of near duplicates.

    Groups are the connected components formed by linking fingerprints within Hamming distance ``max_distance``.
    Returns ``document``, ``doc_id``, ``fingerprint``, the group's ``representative`` and its ``component_id``,
    which is the smallest ``doc_id`` in the group.

    Null, empty and blank texts have fingerprint zero and are linked like any other. Long texts are not truncated.
    Duplicate rows are preserved. A row with a null ``doc_id`` can link other rows, but is the representative only if
    every ID in its group is null. Ties on ``doc_id`` are broken by text hash. Other columns are ignored, and empty
    input returns no rows.
    """
    hashed = checkpoint(
        documents.select(
            document_key(), simhash("text", shingle_words).alias("fingerprint")
        )
    )
    sort_key = F.struct(F.isnull("document.doc_id").alias("without_id"), "document")
    fingerprints = checkpoint(
        hashed.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    roots = component_roots(
        find_near_duplicate_edges(fingerprints, max_distance, bucket_rows)
    ).toDF("fingerprint", "root")
    components = fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    components = checkpoint(components)
    representatives = components.groupBy("root").agg(
        F.min("first").document.alias("representative")
    )
    groups = join_skewed(
        components, representatives, "root", spread="fingerprint"
    ).select("fingerprint", "representative")
    component_id = F.col("representative.doc_id").alias("component_id")
    return join_skewed(hashed, groups, "fingerprint", spread="document").select(
        "document", "document.doc_id", "fingerprint", "representative", component_id
    )


def drop_near_duplicates(documents: DataFrame, **simhash_options: int) -> DataFrame:
    """Keep only the representative row of each group from ``find_near_duplicate_groups``, with all its columns.

    Among rows with the same ``doc_id`` and ``text``, keep the first when ordered by the other columns as strings.
    """
    groups = find_near_duplicate_groups(documents, **simhash_options)
    representatives = (
        groups.filter(F.col("document") == F.col("representative"))
        .groupBy("document")
        .count()
    )
    representatives = broadcast_if_small(representatives)
    candidates = with_document_key(documents).join(representatives, "document")
    is_duplicate = F.col("count") > 1
    if not representatives.filter(is_duplicate).count():
        return candidates.select("row.*")
    tiebreakers = [
        F.col("row")[name].cast("string")
        for name in documents.columns
        if name != "text"
    ]
    deduplicated = top(candidates.filter(is_duplicate), 1, tiebreakers, by=["document"])
    return (
        candidates.filter(~is_duplicate)
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )
