"""Traffic-light health ratings for the published prediction models."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.functions.expressions import (
    bucketize,
    explode_records,
    or_zero,
    percent_where,
    sum_where,
    traffic_light,
)
from vigia.operators.metrics import compute_classification_metrics, percentage_error
from vigia.reports.durations import read_duration_pairs
from vigia.reports.forecast_accuracy import forecast_vs_actual
from vigia.reports.risk import ALERT_THRESHOLDS_PCT, read_scored_outcomes
from vigia.sources.logs import FORECAST_SERIES

# Volume models whose percentage errors are pooled, each mapped to the predicate that selects its forecasts.
POOLED_FORECASTS = {
    "volume_d1": "tipo = 'total' AND horizonte = 'D+1'",
    "volume_d7": "tipo = 'total' AND horizonte = 'D+7'",
    "turno": "tipo = 'turno'",
}


def _with_health_rating(metrics: DataFrame, color: Column) -> DataFrame:
    rating = F.when(F.isnull("valor"), "cinza").otherwise(color)
    return metrics.toDF("modelo", "n", "valor").withColumn("cor", rating)


def _pooled_error_metrics(name: str, predicate: Column) -> dict[str, Column]:
    mean_error = F.try_divide(
        sum_where(predicate, "summed"), sum_where(predicate, "rated")
    )
    return {
        "modelo": F.lit(name),
        "n": or_zero(sum_where(predicate, "pairs")),
        "valor": mean_error,
    }


def rate_volume_models(comparison: DataFrame) -> DataFrame:
    """Rate the volume models by MAPE. Regimes vary widely in size, so their model uses the median across series."""
    error = percentage_error()
    series_errors = (
        comparison.dropna(subset=["previsto", "real"])
        .groupBy(FORECAST_SERIES)
        .agg(
            F.count("*").alias("pairs"),
            F.count(error).alias("rated"),
            F.sum(error).alias("summed"),
        )
    )
    regime_error = F.when(F.col("tipo") == "regime", F.try_divide("summed", "rated"))
    models = [
        _pooled_error_metrics(name, F.expr(predicate))
        for name, predicate in POOLED_FORECASTS.items()
    ]
    models.append(
        {
            "modelo": F.lit("regime"),
            "n": F.count(regime_error),
            "valor": F.median(regime_error),
        }
    )
    return _with_health_rating(
        series_errors.select(explode_records(models)), traffic_light("valor", 10, 20)
    )


def rate_risk_model(outcomes: DataFrame) -> DataFrame:
    """Rate the risk model by ROC AUC, which is independent of the alert threshold."""
    metrics = compute_classification_metrics(
        outcomes, ALERT_THRESHOLDS_PCT[:1]
    ).selectExpr("'risco'", "vp + fp + fn + vn", "auc")
    return _with_health_rating(
        metrics, bucketize("valor", {"verde": 0.8, "amarelo": 0.7}, "vermelho")
    )


def rate_duration_model(pairs: DataFrame) -> DataFrame:
    """Rate the duration model by the percentage of predictions within one bucket of the actual duration."""
    metrics = pairs.agg(
        F.lit("duracao"), F.count("*"), percent_where(F.abs("off") <= 1)
    )
    return _with_health_rating(
        metrics, bucketize("valor", {"verde": 80, "amarelo": 60}, "vermelho")
    )


def model_traffic_light(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate the six published models green, yellow or red, so that operators know which to trust.

    ``valor`` is the MAPE of a volume forecast, the AUC of the risk scores, or the percentage of predicted
    durations within one bucket of actual. A model that cannot be evaluated yet is grey.
    """
    return (
        rate_volume_models(forecast_vs_actual(spark, data_dir))
        .union(rate_risk_model(read_scored_outcomes(spark, data_dir)))
        .union(rate_duration_model(read_duration_pairs(spark, data_dir)))
    )
