"""Approximate nearest neighbour search by Euclidean distance, with one Vamana graph per shard.

Rows are hash-partitioned into shards of bounded size, which also avoids skew from heavily duplicated vectors.
Queries are replicated to every shard in blocks of bounded size. Each task returns only its top k results per query,
so task memory does not grow with the input.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.functions.expressions import is_finite
from vigia.llm.batches import to_list_array, concat_ranges
from vigia.llm.pruned_graph import build_graph, search_graph
from vigia.operators.ranking import top
from vigia.session import materialize

NEIGHBOURS = 10
SHARD_ROWS = 4096
BLOCK_QUERIES = 4096
DEGREE = 24
BUILD_WIDTH = 48
SEARCH_WIDTH = 96
ALPHA = 1.2

_NODE_SCHEMA = "dimensions int, shard int, node int, vec_ids array<bigint>, vector array<double>, edges array<int>"
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"


def _filter_valid_embeddings(df: DataFrame) -> DataFrame:
    all_finite = F.forall(
        "embedding", lambda value: F.coalesce(is_finite(value), F.lit(False))
    )
    valid = df.filter(
        F.isnotnull("vec_id")
        & all_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return valid.select(
        F.col("vec_id").cast("bigint"),
        "embedding",
        F.size("embedding").alias("dimensions"),
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def _flatten_lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the length of each list."""
    combined = column.combine_chunks()
    return combined.flatten().to_numpy(), combined.value_lengths().to_numpy()


def _to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    return _flatten_lists(column)[0].astype(np.float64).reshape(len(column), -1)


def _build_shard_graph(
    shard: pa.Table, degree: int, width: int, alpha: float
) -> pa.Table:
    """Build the graph for one shard, deduplicating identical vectors into a single node."""
    distinct, inverse = np.unique(
        _to_matrix(shard["embedding"]), axis=0, return_inverse=True
    )
    permutation = np.random.default_rng(0).permutation(len(distinct))
    vectors = distinct[permutation]
    row_to_node = np.argsort(permutation)[inverse]
    ids = shard["vec_id"].to_numpy()
    edges = build_graph(vectors, degree, width, alpha)
    return pa.table(
        {name: shard[name][: len(vectors)] for name in ("dimensions", "shard")}
        | {
            "node": np.arange(len(vectors), dtype=np.int32),
            "vec_ids": to_list_array(
                ids[np.lexsort((ids, row_to_node))], np.bincount(row_to_node)
            ),
            "vector": to_list_array(
                vectors.ravel(), np.full(len(vectors), vectors.shape[1])
            ),
            "edges": to_list_array(edges[edges >= 0], (edges >= 0).sum(axis=1)),
        }
    )


def _search_shard_top_k(
    nodes: pa.Table, queries: pa.Table, k: int, search_fn: Callable[..., Iterable]
) -> pa.Table:
    """Return the top ``k`` rows per query among the ``search_fn`` candidates, ranked by exact distance, then id."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(nodes) and len(queries):
        nodes = nodes.sort_by("node")
        vectors = _to_matrix(nodes["vector"])
        targets = _to_matrix(queries["embedding"])
        (ids, sizes), (neighbours, degrees) = _flatten_lists(
            nodes["vec_ids"]
        ), _flatten_lists(nodes["edges"])
        id_offsets = np.cumsum(sizes) - sizes
        edges = np.full((len(nodes), degrees.max()), -1, np.int32)
        edges[np.arange(edges.shape[1]) < degrees[:, None]] = neighbours
        for query_id, target, candidates in zip(
            queries["vec_id"].to_numpy(), targets, search_fn(vectors, edges, targets)
        ):
            # A node's ids are sorted and equidistant from the query, so only the first k + 1 can reach the top k.
            counts = np.minimum(sizes[candidates], k + 1)
            vec_ids = ids[concat_ranges(id_offsets[candidates], counts)]
            scores = np.repeat(
                np.sqrt(np.square(vectors[candidates] - target).sum(axis=1)), counts
            )
            order = np.lexsort((vec_ids, scores))
            order = order[np.sort(np.unique(vec_ids[order], return_index=True)[1])]
            top_k = order[vec_ids[order] != query_id][:k]
            results.append(
                (np.full(len(top_k), query_id), vec_ids[top_k], scores[top_k])
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), names=["query_id", "vec_id", "score"]
    )


@dataclass(frozen=True)
class GraphIndex:
    """An index of ``shards`` graphs, stored in a ``nodes`` table that can be written and read like any other.

    Indexed rows and queries are skipped if the id is null, or the vector is null, empty, all zeros or has a null or
    non-finite component. Only vectors of the same dimension are compared. Duplicate rows count once, and an id with
    several vectors uses its minimum distance. Other columns are ignored. An empty index or query set returns no rows.
    """

    nodes: DataFrame
    shards: int

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        shard_rows: int = SHARD_ROWS,
        degree: int = DEGREE,
        width: int = BUILD_WIDTH,
        alpha: float = ALPHA,
    ) -> "GraphIndex":
        """Index every row of ``embeddings`` (vec_id, embedding)."""
        num_shards = max(1, ceil(embeddings.count() / shard_rows))
        sharded = (
            _filter_valid_embeddings(embeddings)
            .distinct()
            .withColumn("shard", _hash_partition_id(num_shards))
            .groupBy("dimensions", "shard")
        )
        nodes = sharded.applyInArrow(
            lambda shard: _build_shard_graph(shard, degree, width, alpha), _NODE_SCHEMA
        )
        return cls(materialize(nodes), num_shards)

    def search(
        self,
        queries: DataFrame,
        k: int = NEIGHBOURS,
        width: int = SEARCH_WIDTH,
        block_queries: int = BLOCK_QUERIES,
    ) -> DataFrame:
        """Find ``k`` approximate nearest neighbours for each of ``queries`` (vec_id, embedding), excluding its own id.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the exact distance in double precision.
        Ties are broken by the smaller id. A larger beam ``width`` improves recall.
        """
        return self._nearest(
            queries,
            k,
            block_queries,
            lambda *args: search_graph(*args, max(width, 2 * k + 2)),
        )

    def recall(
        self, queries: DataFrame, k: int = NEIGHBOURS, width: int = SEARCH_WIDTH
    ) -> float | None:
        """Return the recall@k of ``search`` on ``queries``, using brute-force search as the ground truth."""
        exact = self._nearest(
            queries,
            k,
            BLOCK_QUERIES,
            lambda vectors, _, targets: [np.arange(len(vectors))] * len(targets),
        )
        approximate = self.search(queries, k, width).select(
            "query_id", "vec_id", F.lit(1).alias("found")
        )
        joined = exact.join(approximate, ["query_id", "vec_id"], "left")
        return joined.agg(F.try_divide(F.count("found"), F.count("*"))).first()[0]

    def _nearest(
        self,
        queries: DataFrame,
        k: int,
        block_queries: int,
        search_fn: Callable[..., Iterable],
    ) -> DataFrame:
        num_blocks = max(1, ceil(queries.count() / block_queries))
        keys = ("dimensions", "shard", "block")
        query_blocks = (
            _filter_valid_embeddings(queries)
            .distinct()
            .withColumn("block", _hash_partition_id(num_blocks))
        )
        query_blocks = query_blocks.withColumn(
            "shard", _explode_partition_ids(self.shards)
        ).groupBy(*keys)
        cogrouped = (
            self.nodes.withColumn("block", _explode_partition_ids(num_blocks))
            .groupBy(*keys)
            .cogroup(query_blocks)
        )
        candidates = cogrouped.applyInArrow(
            lambda nodes, block: _search_shard_top_k(nodes, block, k, search_fn),
            _RESULT_SCHEMA,
        )
        min_scores = candidates.groupBy("query_id", "vec_id").agg(
            F.min("score").alias("score")
        )
        ranked = top(min_scores, k, ["score", "vec_id"], by=["query_id"])
        return ranked.select(
            "query_id", F.col("posicao").alias("rank"), "vec_id", "score"
        )
