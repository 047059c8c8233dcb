"""Forecast total daily incident volume at the D+1 and D+7 horizons."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.forecasting.fitting import (
    apply_models,
    backtest,
    fit_models,
    explode_horizons,
    rounded_forecast,
)
from vigia.forecasting.learners import Boosting, Candidate
from vigia.forecasting.series import daily_features, daily_series
from vigia.functions.expressions import percent_above
from vigia.operators.metrics import compute_error_metrics
from vigia.session import checkpoint, run_concurrently
from vigia.sources.store import Store
from vigia.sources.tables import read_incidents

FEATURES = ("lag_1", "lag_7", "media_7d", "tem_am", "mes")
MODELS = {
    "D+1": Candidate(Boosting(trees=100, depth=4, rate=0.03), FEATURES),
    "D+7": Candidate(Boosting(trees=100, depth=2, rate=0.05), FEATURES),
}
# The outlook uses the full calendar, so add day of week to identify days that never have incidents.
OUTLOOK_MODELS = {
    horizon: replace(model, features=(*FEATURES, "dia_semana"))
    for horizon, model in MODELS.items()
}
TABLES = {"D+1": "previsao_d1", "D+7": "previsao_d7"}


def _model_inputs(series: DataFrame) -> DataFrame:
    return explode_horizons(series, real="target", data_alvo="data").withColumn(
        "candidato", F.col("horizonte")
    )


def predict_daily_volume(models: DataFrame, series: DataFrame) -> DataFrame:
    """Score rows from ``daily_series`` with the saved models."""
    predictions = apply_models(models, _model_inputs(series), [], MODELS)
    return predictions.select(
        "horizonte",
        F.col("data").alias("data_base"),
        "data_alvo",
        "real",
        rounded_forecast(),
    )


def forecast_daily_volume(incidents: DataFrame, store: Store) -> DataFrame:
    """Fit both models on the training set, save them with their error metrics, and return test set forecasts."""
    series = checkpoint(daily_series(incidents))
    train_df = _model_inputs(series.filter("conjunto = 'treino'"))
    models = store.save("modelos/volume_diario", fit_models(train_df, [], MODELS))
    forecasts = store.save(
        "previsoes/volume_diario",
        predict_daily_volume(models, series.filter("conjunto = 'teste'")),
    )
    export_tasks = [
        partial(
            store.export,
            f"previsoes/{name}",
            forecasts.filter(F.col("horizonte") == horizon).orderBy("data_base"),
        )
        for horizon, name in TABLES.items()
    ]
    report_task = partial(
        store.report, "volume_diario", compute_error_metrics(forecasts, ["horizonte"])
    )
    run_concurrently(store.spark, [report_task, *export_tasks])
    return forecasts


def daily_volume_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and backtest the D+1 and D+7 daily volume models.

    Gradient-boosted trees are trained on the first 80% of days. Returns one row per horizon and test day
    (``data_base``), with the target date, actual count and forecast. Saves the models, their error metrics and
    one CSV per horizon.
    """
    return forecast_daily_volume(read_incidents(spark, data_dir), Store(spark, out_dir))


def project_daily_volume(incidents: DataFrame) -> DataFrame:
    """Compute ``daily_volume_outlook`` for the given incidents; empty if the series is too short to train on."""
    inputs = _model_inputs(
        checkpoint(
            daily_features(incidents, with_empty_days=True).filter("lag_7 IS NOT NULL")
        )
    )
    has_target = F.isnotnull("real")
    is_latest = F.isnull("data_d1")
    predictions = backtest(
        inputs.filter(has_target | is_latest),
        [],
        OUTLOOK_MODELS,
        is_training=has_target,
    )
    date_cols = [
        F.col("data").alias("data_base"),
        F.date_add("data", "days_ahead").alias("data_alvo"),
    ]
    forecasts = predictions.select(
        "horizonte", *date_cols, rounded_forecast(), "media_7d"
    )
    return forecasts.withColumn("vs_media_pct", percent_above("previsto", "media_7d"))


def daily_volume_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast volume one and seven days after the last exported day, for staff planning.

    Refits the ``daily_volume_forecast`` models on all calendar days with a known target, including days with no
    incidents. Returns one row per horizon, with the forecast and its percentage above the latest 7-day average.
    """
    return project_daily_volume(read_incidents(spark, data_dir))
