import time
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests.brute_force import auc
from tests.support import at, column, ticket_id
from vigia.functions.expressions import divide_to_two_decimals
from vigia.operators.ancestry import find_roots
from vigia.operators.eigenvalues import eigenvalues
from vigia.operators.joins import broadcast_if_small, join_skewed
from vigia.operators.metrics import compute_classification_metrics
from vigia.operators.quantiles import Rollup, exact_quantiles
from vigia.operators.ranking import with_row_number, with_running_sums
from vigia.operators.timelines import with_next_opening
from vigia.session import run_concurrently

pytestmark = pytest.mark.usefixtures("many_partitions")

ROWS = 6000


@pytest.fixture(scope="module")
def skewed():
    """Return a skewed dataset where one group holds most rows and about a third of the values are tied."""
    rng = np.random.default_rng(0)
    values = rng.lognormal(3, 4, ROWS) * rng.choice([-1, 1, 1], ROWS)
    return pd.DataFrame(
        {
            "numero": [ticket_id(index) for index in range(ROWS)],
            "grupo": [
                "alone",
                *rng.choice(["hot"] * 8 + ["a", "b"], ROWS - 1).tolist(),
            ],
            "value": np.where(rng.random(ROWS) < 1 / 3, 7.0, values),
            "weight": rng.integers(1, 5, ROWS),
        }
    )


def largest_partition_share(df):
    partition_sizes = (
        df.selectExpr("spark_partition_id() AS part")
        .groupBy("part")
        .count()
        .toPandas()["count"]
    )
    return partition_sizes.max() / partition_sizes.sum()


@pytest.mark.parametrize("by", [[], ["grupo"]])
def test_row_numbers_match_full_sort(spark, skewed, by):
    sorted_pdf = skewed.sort_values(
        ["value", "numero"], ascending=[False, True]
    ).assign(all=1)
    numbered_df = with_row_number(
        spark.createDataFrame(skewed), [F.desc("value"), "numero"], by
    )
    assert column(numbered_df, "posicao") == list(
        (sorted_pdf.groupby(by or "all").cumcount() + 1).sort_index()
    )
    assert largest_partition_share(numbered_df) < 0.5


def test_running_sums_accumulate_across_partitions(spark, skewed):
    result_df = with_running_sums(
        spark.createDataFrame(skewed), ["numero"], so_far=F.col("weight")
    )
    assert column(result_df, "so_far") == list(accumulate(skewed.weight))


def test_quantiles_match_numpy(spark, skewed):
    probabilities = {"low": 0.0, "p10": 0.1, "p50": 0.5, "p99": 0.99, "high": 1.0}
    result_df = exact_quantiles(
        spark.createDataFrame(skewed),
        ["grupo"],
        "value",
        probabilities,
        weight="weight",
    )
    expected = {
        group: approx(
            np.quantile(
                group_pdf.value.repeat(group_pdf.weight), list(probabilities.values())
            )
        )
        for group, group_pdf in skewed.groupby("grupo")
    }
    assert {group: quantiles for group, *quantiles in result_df.collect()} == expected


@pytest.mark.parametrize("bucket_width", [0.001, 100])
def test_quantiles_support_overlapping_groups(spark, skewed, bucket_width):
    groups = F.array(
        F.struct(F.col("grupo").alias("name")), F.struct(F.lit("all").alias("name"))
    )
    df = spark.createDataFrame(skewed)
    rollup = Rollup(["grupo"], groups)
    result_df = exact_quantiles(
        df, ["name"], "value", {"p90": 0.9}, rollup=rollup, bucket_width=bucket_width
    )
    expected = {
        "all": skewed.value.quantile(0.9),
        **skewed.groupby("grupo").value.quantile(0.9),
    }
    assert dict(result_df.collect()) == approx(expected)


def test_auc_counts_all_pairs_with_ties_as_half(spark, skewed):
    scored_pdf = pd.DataFrame(
        {
            "probabilidade": 1 / (1 + skewed.value.abs()),
            "real": (skewed.weight == 1).astype(int),
        }
    )
    metrics = compute_classification_metrics(
        spark.createDataFrame(scored_pdf), [50]
    ).first()
    assert metrics.auc == approx(auc(scored_pdf.real, scored_pdf.probabilidade))


def test_skew_join_distributes_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("a", 2), ("unused", 3)], "grupo string, fact int"
    )
    joined_df = join_skewed(
        spark.createDataFrame(skewed), lookup_df, "grupo"
    ).checkpoint()
    assert column(joined_df, "fact") == [
        {"hot": 1, "a": 2}.get(group) for group in skewed.grupo
    ]
    assert largest_partition_share(joined_df) < 0.2


def test_skew_join_distributes_null_keys_across_partitions(spark, skewed):
    df = spark.createDataFrame(skewed).replace("hot", None)
    joined_df = join_skewed(
        df,
        spark.createDataFrame([("a", 2), (None, 9)], "grupo string, fact int"),
        "grupo",
    )
    assert column(joined_df, "fact") == [{"a": 2}.get(group) for group in skewed.grupo]
    assert largest_partition_share(joined_df.checkpoint()) < 0.2


def test_next_opening_distributes_tied_timestamps_across_partitions(spark):
    burst_ts = at("2025-12-01 10:00")
    later_ts = at("2025-12-03")
    rows = [
        (ticket_id(number), "IC1", burst_ts if number else later_ts)
        for number in range(ROWS)
    ]
    result_df = with_next_opening(
        spark.createDataFrame(rows, "numero string, item string, aberto timestamp_ntz")
    )
    assert column(result_df, "proximo") == [None, *[burst_ts] * (ROWS - 2), later_ts]
    assert largest_partition_share(result_df.checkpoint()) < 0.2


@pytest.mark.parametrize(
    ("length", "session_limit", "is_broadcast"),
    [
        (1, "20k", True),
        (1000, "20k", False),
        (100, "20k", True),
        (100, "1k", False),
        (1, "-1", False),
    ],
)
def test_broadcast_depends_on_measured_size_in_bytes(
    spark, monkeypatch, capsys, length, session_limit, is_broadcast
):
    monkeypatch.setattr("vigia.operators.joins.BROADCAST_LIMIT_BYTES", 5000)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", session_limit)
    lookup_df = broadcast_if_small(
        spark.range(10).withColumn("text", F.lit("x" * length))
    )
    # Disable auto-broadcast so that only broadcast_if_small can trigger a broadcast join.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.range(100).join(lookup_df, "id").explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast


def test_find_roots_handles_long_chains_and_cycles(spark):
    chain_edges = [(ticket_id(depth), ticket_id(depth - 1)) for depth in range(1, 301)]
    cycle_edges = [("a", "b"), ("b", "c"), ("c", "a"), ("tail", "a")]
    roots_df = find_roots(
        spark.createDataFrame(chain_edges + cycle_edges, "numero string, pai string")
    )
    assert column(roots_df, "profundidade") == [*range(1, 301), *[None] * 4]
    assert column(roots_df, "raiz") == [ticket_id(0)] * 300 + [None] * 4


@pytest.mark.parametrize(
    ("dividend", "divisor", "expected"),
    [
        (1, 8, "0.13"),
        (-1, 8, "-0.13"),
        (4_999_999_999, 10**12, "0.00"),
        (10**17, 10, "None"),
        (1, 0, "None"),
    ],
)
def test_division_avoids_double_rounding(spark, dividend, divisor, expected):
    df = spark.createDataFrame([(dividend, divisor)], "a bigint, b bigint")
    assert (
        str(df.select(divide_to_two_decimals(df.a, df.b, precision=18)).first()[0])
        == expected
    )


def test_failure_cancels_concurrent_actions(spark):
    def fail():
        time.sleep(1)
        raise ValueError("first")

    long_running_df = spark.range(10**15).selectExpr("max(hash(id))")
    with pytest.raises(ValueError, match="first"):
        run_concurrently(spark, [long_running_df.collect, fail])


def test_distributed_eigenvalues_match_numpy(spark, monkeypatch):
    monkeypatch.setattr("vigia.operators.eigenvalues.CELLS_PER_TASK", 80)
    factors = np.random.default_rng(1).normal(size=(12, 9))
    matrix_df = spark.createDataFrame(
        list(enumerate((factors @ factors.T).tolist())), "j int, values array<double>"
    )
    actual = column(eigenvalues(matrix_df, 12), "eigenvalue", "eigenvalue")
    assert actual == approx(list(np.linalg.eigvalsh(factors @ factors.T)), abs=1e-6)
