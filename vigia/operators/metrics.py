"""Exact evaluation metrics for forecasts (``previsto`` against ``real``) and risk scores."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.functions.expressions import built_once, explode_records, or_zero
from vigia.operators.ranking import preceding_rows_window

_SCORE_BUCKETS = 1 << 16


def forecast_error() -> Column:
    """Return the signed error, which is positive when the forecast is too high."""
    return F.col("previsto").cast("double") - F.col("real")


def percentage_error() -> Column:
    """Return the absolute percentage error, or null if ``real`` is not positive."""
    return F.when(F.col("real") > 0, 100 * F.abs(forecast_error()) / F.col("real"))


def mean_absolute_error() -> Column:
    return F.avg(F.abs(forecast_error()))


@built_once
def _standard_metrics() -> list[Column]:
    mse = F.avg(forecast_error() ** 2)
    return [
        F.count("*").alias("n"),
        mean_absolute_error().alias("mae"),
        # When all errors are equal, rounding could otherwise put the RMSE slightly below the MAE.
        F.greatest(F.sqrt(mse), mean_absolute_error()).alias("rmse"),
        F.when(
            F.min("real") < F.max("real"), 1 - F.try_divide(mse, F.var_pop("real"))
        ).alias("r2"),
        F.avg(percentage_error()).alias("mape"),
    ]


def compute_error_metrics(
    predictions: DataFrame, by: Sequence[str] = (), extras: Sequence[Column] = ()
) -> DataFrame:
    """Compute ``n``, ``mae``, ``rmse``, ``r2`` and ``mape`` per group, followed by the aggregates in ``extras``."""
    return predictions.groupBy(*by).agg(*_standard_metrics(), *extras)


def _sum_concordant_pairs(
    bins: DataFrame, by: Sequence[str], order_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Sum each group's ordered bins, adding to ``wins`` the pairs with the positive in a higher bin than the negative."""
    negatives_below = or_zero(
        F.sum("negatives").over(preceding_rows_window(by, order_col))
    )
    return (
        bins.withColumn(
            "wins", F.col("wins") + F.col("positives").cast("double") * negatives_below
        )
        .groupBy(*by)
        .agg(*(or_zero(F.sum(name)).alias(name) for name in sum_cols))
    )


def compute_classification_metrics(
    predictions: DataFrame, thresholds_pct: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Evaluate ``probabilidade`` against the binary label ``real``, returning one row per group and threshold.

    ``vp``, ``fp``, ``fn`` and ``vn`` count true positives, false positives, false negatives and true negatives. AUC
    counts concordant pairs exactly without materializing them: first within narrow score buckets, then across
    bucket totals. The other metrics share the same aggregations, so the input is read once.
    """
    score = F.col("probabilidade")
    positives = F.col("positives")
    negatives = F.col("negatives")
    metric_terms = {
        "wins": 0.5 * positives * negatives,
        "squared_error": positives * (1 - score) ** 2 + negatives * score**2,
    }
    for pct in thresholds_pct:
        predicted_label = (score >= pct / 100).cast("int")
        metric_terms |= {
            f"vp_{pct}": predicted_label * positives,
            f"fp_{pct}": predicted_label * negatives,
        }
    scores = (
        predictions.groupBy(*by, "probabilidade")
        .agg(
            F.count_if(F.col("real") == 1).alias("positives"),
            F.count_if(F.col("real") == 0).alias("negatives"),
        )
        .withColumns({"bucket": F.floor(score * _SCORE_BUCKETS), **metric_terms})
    )
    sum_cols = ["positives", "negatives", *metric_terms]
    buckets = _sum_concordant_pairs(scores, [*by, "bucket"], "probabilidade", sum_cols)
    per_threshold = explode_records(
        {"limiar_pct": F.lit(pct), "vp": F.col(f"vp_{pct}"), "fp": F.col(f"fp_{pct}")}
        for pct in thresholds_pct
    )
    totals = _sum_concordant_pairs(buckets, by, "bucket", sum_cols).select(
        "*", per_threshold
    )
    return totals.selectExpr(
        *by,
        "limiar_pct",
        "vp",
        "fp",
        "positives - vp AS fn",
        "negatives - fp AS vn",
        "try_divide(vp + negatives - fp, positives + negatives) AS acuracia",
        "try_divide(vp, vp + fp) AS precisao",
        "try_divide(vp, positives) AS recall",
        "try_divide(positives, positives + negatives) AS taxa_base",
        "try_divide(squared_error, positives + negatives) AS brier",
        "try_divide(wins, double(positives) * negatives) AS auc",
    )
