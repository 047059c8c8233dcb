import math

import numpy as np
import pytest

from tests.llm.support import with_clashing_columns
from vigia.llm.corpus import read_corpus_table
from vigia.llm.neighbours import GraphIndex
from vigia.llm.pruned_graph import build_graph, robust_prune, search_graph
from vigia.llm.queries import nearest_embeddings
from vigia.session import create_small_dataframe


def embeddings(spark, rows):
    return create_small_dataframe(
        spark, list(rows), "vec_id bigint, embedding array<double>"
    )


def test_robust_prune_keeps_one_edge_per_direction_and_longer_edges_when_relaxed():
    points = np.array([[0, 0], [1, 0], [2, 0], [0, 1.5], [30, 0]], float)
    candidates = np.array([[4, 3, 2, 1, -1]])
    assert robust_prune(points, np.array([0]), candidates, 4, 1.0).tolist() == [
        [1, 3, -1, -1]
    ]
    assert robust_prune(points, np.array([0]), candidates, 4, 1.2).tolist() == [
        [1, 3, 4, -1]
    ]


def test_graph_search_has_high_recall_despite_dense_cluster():
    rng = np.random.default_rng(1)
    vectors = rng.permutation(
        np.vstack([rng.normal(size=(1000, 32)), 1e-4 * rng.normal(size=(600, 32))])
    )
    beams = search_graph(vectors, build_graph(vectors, 24, 48, 1.2), vectors[:100], 96)
    exact = np.argsort(np.square(vectors[:100, None] - vectors).sum(axis=2), axis=1)[
        :, :10
    ]
    assert (
        np.mean([np.isin(nearest, beam).mean() for nearest, beam in zip(exact, beams)])
        >= 0.95
    )


def test_nearest_embeddings_has_high_recall_and_exact_scores(spark, medium_dir):
    vectors = {
        row.vec_id: row.embedding
        for row in read_corpus_table(spark, medium_dir, "embeddings").collect()
    }
    rows = nearest_embeddings(spark, medium_dir).orderBy("query_id", "rank").collect()
    queries = sorted(vec_id for vec_id in vectors if vec_id % 100 == 0)
    assert [(row.query_id, row.rank) for row in rows] == [
        (query, rank) for query in queries for rank in range(1, 11)
    ]
    distances = {
        query: {
            vec_id: math.dist(vectors[query], vectors[vec_id]) for vec_id in vectors
        }
        for query in queries
    }
    assert [row.score for row in rows] == pytest.approx(
        [distances[row.query_id][row.vec_id] for row in rows], 1e-13
    )
    exact = {
        query: sorted(vectors, key=distances[query].get)[1:11] for query in queries
    }
    assert np.mean([row.vec_id in exact[row.query_id] for row in rows]) >= 0.9


def test_search_handles_duplicate_vectors_across_shards_and_query_blocks(
    spark, many_partitions
):
    vectors = np.random.default_rng(1).normal(size=(3000, 48))
    vectors[::3] = vectors[0]
    df = embeddings(spark, enumerate(vectors.tolist()))
    index = GraphIndex.build(df, shard_rows=1000)
    queries_df = df.filter("vec_id % 50 = 0")
    assert (
        index.shards == 3
        and index.nodes.selectExpr("sum(size(vec_ids))").first()[0] == 3000
    )
    assert index.recall(queries_df) >= 0.95
    neighbours = (
        index.search(queries_df, block_queries=20).orderBy("query_id", "rank").collect()
    )
    assert len(neighbours) == 600 and [row[2:] for row in neighbours[:10]] == [
        (vec_id, 0.0) for vec_id in range(3, 33, 3)
    ]


def test_search_skips_invalid_embeddings_and_deduplicates_ids(spark):
    invalid_rows = [
        (10, None),
        (11, []),
        (12, [0.0, 0.0]),
        (13, [1.0, None]),
        (14, [1.0, math.nan]),
        (15, [math.inf, 1.0]),
    ]
    rows = [
        (1, [1.0, 0.0]),
        (3, [1.0, 1.0]),
        (2, [1.0, -1.0]),
        (2, [1.0, -1.0]),
        (4, [1e30, 0.0]),
        (3, [9.0, 9.0]),
    ]
    df = with_clashing_columns(
        embeddings(
            spark, [*rows, *invalid_rows, (None, [1.0, 0.0]), (20, [1.0] * 5000)]
        )
    )
    neighbours_df = GraphIndex.build(df).search(
        df.filter("vec_id = 1 OR vec_id >= 10 OR vec_id IS NULL")
    )
    assert sorted(neighbours_df.collect()) == [
        (1, 1, 2, 1.0),
        (1, 2, 3, 1.0),
        (1, 3, 4, 1e30),
    ]


def test_empty_index_or_queries_return_no_rows(spark):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [(1, [1.0])])
    assert (
        GraphIndex.build(empty_df).search(single_row_df).collect()
        == GraphIndex.build(single_row_df).search(empty_df).collect()
        == []
    )
