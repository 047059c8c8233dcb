"""Assign documents to shards balanced by bytes, tokens and rows using vector bin packing (Panigrahy et al., 2011).

Identical texts form a group. Groups are assigned in descending size order, each to the shard whose remaining
capacity has the highest dot product with the group's demand. This greedy heuristic is sequential, so it is
parallelized across hash partitions (the ``lane`` column): the few oversized groups are assigned first, then each
partition packs its share of the remaining capacity. Balancing each partition balances the shards overall.

Only sizes and hashes are shuffled until the shards are written.
"""

from collections.abc import Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.functions.expressions import lookup, or_zero
from vigia.llm.corpus import null_to_empty
from vigia.operators.joins import join_skewed
from vigia.operators.ranking import with_row_number
from vigia.session import checkpoint

SHARDS = 40
ROW_OVERHEAD_BYTES = 16
GROUPS_PER_PARTITION = 20_000

# Relative penalty for imbalance in bytes, tokens and rows.
MEASURE_WEIGHTS = (1.0, 0.25, 0.02)

_MEASURES = ("size", "tokens", "rows")
_ASSIGNMENT_SCHEMA = "piece bigint, shard int"

# A group is oversized if it takes at least 1/N of a shard in any measure, so there are at most 3N per shard.
_OVERSIZED_PER_SHARD = 64


def _build_demand_matrix(groups: pa.Table) -> np.ndarray:
    return np.column_stack([groups[name].to_numpy() for name in _MEASURES])


def _bin_pack(
    groups: pa.Table, free_capacity: np.ndarray, weights: Sequence[float]
) -> pa.Table:
    """Assign ``groups`` to their best-fitting shards, largest first. Updates ``free_capacity`` in place."""
    demands = _build_demand_matrix(groups)
    keys = groups["piece"].to_numpy()
    weighted_demands = demands * weights
    shard_ids = np.empty(len(groups), np.int32)
    for i in np.lexsort((keys, -(weighted_demands * demands).sum(axis=1))):
        shard_ids[i] = shard = (free_capacity @ weighted_demands[i]).argmax()
        free_capacity[shard] -= demands[i]
    return pa.table({"piece": keys, "shard": shard_ids})


def _assign_shards(
    groups: DataFrame, shards: int, lane_groups: int, weights: Sequence[float]
) -> DataFrame:
    """Assign a ``shard`` to each ``piece``, normalizing all measures to fractions of one shard's capacity."""
    num_groups, *totals = groups.agg(
        F.count("*"), *(F.sum(name) for name in _MEASURES)
    ).first()
    normalized = groups.withColumns(
        {
            name: F.col(name) * (shards / (total or 1))
            for name, total in zip(_MEASURES, totals)
        }
    )
    is_oversized = F.greatest(*_MEASURES) >= 1 / _OVERSIZED_PER_SHARD
    free_capacity = np.ones((shards, len(_MEASURES)))
    preassigned = _bin_pack(
        normalized.filter(is_oversized).toArrow(), free_capacity, weights
    )

    def pack_partition(partition: pa.Table) -> pa.Table:
        capacity = (
            free_capacity
            * _build_demand_matrix(partition).sum(axis=0)
            / np.maximum(free_capacity.sum(axis=0), 1e-12)
        )
        # Rotate the starting shard per partition so that ties do not always go to shard 0.
        offset = partition["lane"][0].as_py() % shards
        assignments = _bin_pack(partition, np.roll(capacity, -offset, axis=0), weights)
        return assignments.set_column(
            1, "shard", [(assignments["shard"].to_numpy() + offset) % shards]
        )

    num_partitions = max(1, ceil(num_groups / lane_groups))
    partitions = (
        normalized.filter(~is_oversized)
        .withColumn("lane", F.pmod("piece", F.lit(num_partitions)))
        .groupBy("lane")
    )
    return partitions.applyInArrow(pack_partition, _ASSIGNMENT_SCHEMA).union(
        groups.sparkSession.createDataFrame(preassigned, _ASSIGNMENT_SCHEMA)
    )


def _aggregate_pieces(df: DataFrame) -> DataFrame:
    aggregations = [
        F.sum("size").alias("size"),
        F.sum("tokens").alias("tokens"),
        F.count("*").alias("rows"),
    ]
    return checkpoint(df.groupBy("piece").agg(*aggregations))


def with_shards(
    documents: DataFrame,
    shards: int = SHARDS,
    tokens: Column | None = None,
    lane_groups: int = GROUPS_PER_PARTITION,
    weights: Sequence[float] = MEASURE_WEIGHTS,
) -> DataFrame:
    """Return each document (doc_id, text) as a ``row`` struct with ``size``, ``tokens``, ``text_crc32`` and ``shard``.

    ``size`` is the text's length in UTF-8 bytes plus 16. ``tokens`` defaults to the whitespace-delimited word count
    unless a token count column is given. Identical texts share a shard, except that a group exceeding one shard's
    byte capacity is split by salting on ``doc_id``. Rows with the same text and ``doc_id`` always share a shard.

    Null text is treated as empty and a null token count as 0. Individual texts are never split or truncated. Ties
    are broken by hash, so the result is independent of input order and partitioning. Empty input returns no rows.
    """
    text = null_to_empty("text")
    df = documents.select(
        F.struct("*").alias("row"),
        "doc_id",
        F.xxhash64(text).alias("piece"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        (F.octet_length(text).cast("bigint") + ROW_OVERHEAD_BYTES).alias("size"),
        or_zero(F.regexp_count(text, F.lit(r"\S+")) if tokens is None else tokens)
        .cast("bigint")
        .alias("tokens"),
    )
    groups = _aggregate_pieces(df)
    capacity = groups.agg(or_zero(F.sum("size"))).first()[0] / shards
    if groups_to_split := groups.filter(
        (F.col("size") > capacity) & (F.col("rows") > 1)
    ).collect():
        num_splits = lookup(
            "piece",
            {
                group.piece: ceil(_OVERSIZED_PER_SHARD * group.size / capacity)
                for group in groups_to_split
            },
        )
        salted_key = F.xxhash64("piece", F.pmod(F.xxhash64("doc_id"), num_splits))
        df = df.withColumn(
            "piece", F.when(num_splits.isNull(), F.col("piece")).otherwise(salted_key)
        )
        groups = _aggregate_pieces(df)
    assignments = _assign_shards(groups, shards, lane_groups, weights)
    return join_skewed(df, assignments, "piece", spread="doc_id").drop("piece")


def _shuffle_order() -> list[Column]:
    """Return deterministic pseudorandom sort keys that scatter adjacent input rows within a shard."""
    return [F.xxhash64("doc_id"), F.col("doc_id"), F.col("text_crc32"), F.col("size")]


def build_shard_manifest(sharded: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32``, ``shard`` and a zero-based ``slot`` for each ``with_shards`` row."""
    manifest = sharded.select("doc_id", "size", "text_crc32", "shard")
    numbered = with_row_number(checkpoint(manifest), _shuffle_order(), by=["shard"])
    return numbered.select(*manifest.columns, (F.col("posicao") - 1).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the ``row`` structs from ``with_shards`` to new Parquet partitions at ``path/shard=N``.

    A large shard is written by multiple tasks. Reading its files in name order returns the rows in slot order.
    """
    ordered = sharded.orderBy("shard", *_shuffle_order())
    ordered.select("row", "shard").write.partitionBy("shard").parquet(path)
