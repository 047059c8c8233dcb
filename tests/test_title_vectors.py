import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests.brute_force import cosine_cluster_metrics, tfidf
from tests.support import explain_plan
from vigia.operators.clusters import ClusterStats, compute_separation_metrics
from vigia.text.tfidf import NGRAM_CONFIGS, learn_vocabulary, vectorise

# Synthetic cleaned titles mapped to their incident counts.
TEXTS = {
    "fila": 3,
    "fila cheia": 2,
    "rede lenta fila cheia": 4,
    "rio": 1,
    " ".join(["rede caiu"] * 40): 2,
    "caiu": 1,
}


@pytest.mark.parametrize("config", NGRAM_CONFIGS)
@pytest.mark.parametrize("slice_bytes", [1, 30, 10_000])
def test_in_task_tokenisation_matches_brute_force_for_any_slice_size(
    spark, monkeypatch, config, slice_bytes
):
    monkeypatch.setattr("vigia.text.tfidf._SLICE_BYTES", slice_bytes)
    rows = [(number, *entry) for number, entry in enumerate(TEXTS.items())]
    texts_df = spark.createDataFrame(
        rows, "numero int, texto string, peso bigint"
    ).coalesce(1)
    vocabulary_df = learn_vocabulary(texts_df, NGRAM_CONFIGS[config])
    vectors_df = vectorise(texts_df, NGRAM_CONFIGS[config], vocabulary_df, ["texto"])
    titles = [
        text for text, incident_count in TEXTS.items() for _ in range(incident_count)
    ]
    expected = tfidf(pd.Series(titles), config).groupby(np.array(titles)).first()
    terms_by_index = dict(vocabulary_df.select("indice", "termo").collect())
    assert set(terms_by_index.values()) == set(
        expected.columns
    ) and "regexp_extract_all" not in explain_plan(vectors_df)
    for row in vectors_df.collect():
        weights = expected.loc[row.texto]
        assert dict(zip(map(terms_by_index.get, row.indices), row.valores)) == approx(
            weights[weights > 0].to_dict()
        )


def test_multiple_clusterings_are_evaluated_in_two_passes(spark):
    vectors = np.random.default_rng(1).random((60, 5))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    rows = [
        (point_id, 1, list(range(5)), vector)
        for point_id, vector in enumerate(vectors.tolist())
    ]
    points_df = spark.createDataFrame(
        rows, "id int, peso int, indices array<int>, valores array<double>"
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows_read.add(len(batch))
        return batch

    cluster_counts = {"two": 2, "three": 3, "seven": 7}
    instrumented_df = points_df.mapInArrow(
        lambda batches: map(count_rows, batches), points_df.schema
    )
    assigned_df = instrumented_df.withColumns(
        {name: F.col("id") % k for name, k in cluster_counts.items()}
    )
    metrics = compute_separation_metrics(
        assigned_df, ClusterStats.of_each(assigned_df, 5, list(cluster_counts))
    )
    assert rows_read.value == 2 * len(rows)
    for name, k in cluster_counts.items():
        assert list(metrics[name].values()) == approx(
            cosine_cluster_metrics(vectors, np.arange(60) % k)
        )
