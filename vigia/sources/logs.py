"""Readers for the latest predictions in the append-only prediction logs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.functions.expressions import first_match, is_finite
from vigia.functions.strings import fold
from vigia.sources.tables import filter_log_by_incidents, read_incidents, read_table

# Maps each per-incident log to its prediction column.
PREDICTION_LOGS = {
    "risk_log": "probabilidade",
    "duration_log": "duracao_prevista",
    "theme_labels": "tema",
    "regime_labels": "regime",
}

# Substrings used to normalize free-text shift names, in match order.
SHIFT_FRAGMENTS = {
    "madrug": "Madrugada",
    "manh": "Manhã",
    "tarde": "Tarde",
    "noite": "Noite",
    "notur": "Noite",
}

FORECAST_SERIES = ["tipo", "serie", "horizonte"]


def get_latest_values(
    log: DataFrame, column: str, *extra_aggs: Column, tickets: DataFrame | None = None
) -> DataFrame:
    """Return the latest value of ``column`` per ticket number, even if null, along with ``extra_aggs``.

    If a small set of ``tickets`` is given, the log is filtered to them before aggregation.
    """
    valid = log.filter("numero IS NOT NULL")
    trimmed = (
        valid.withColumn("numero", F.trim("numero"))
        if tickets is None
        else filter_log_by_incidents(valid, tickets)
    )
    return trimmed.groupBy("numero").agg(
        F.max_by(column, "seq").alias(column), *extra_aggs
    )


def read_latest_predictions(
    spark: SparkSession, data_dir: str, log_name: str, tickets: DataFrame | None = None
) -> DataFrame:
    return get_latest_values(
        read_table(spark, data_dir, log_name),
        PREDICTION_LOGS[log_name],
        tickets=tickets,
    )


def read_risk_scores(
    spark: SparkSession, data_dir: str, tickets: DataFrame | None = None
) -> DataFrame:
    """Read ``numero`` and ``probabilidade`` where the latest score is in [0, 1], with no fallback to older scores."""
    return read_latest_predictions(spark, data_dir, "risk_log", tickets).filter(
        "probabilidade BETWEEN 0 AND 1"
    )


def read_predicted_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``numero`` and ``duracao_prevista`` where the latest prediction is finite."""
    return read_latest_predictions(spark, data_dir, "duration_log").filter(
        is_finite("duracao_prevista")
    )


def read_themes(
    spark: SparkSession, data_dir: str, tickets: DataFrame | None = None
) -> DataFrame:
    """Read ``numero`` and ``tema`` for tickets that currently have a theme."""
    return read_latest_predictions(spark, data_dir, "theme_labels", tickets).filter(
        "tema IS NOT NULL"
    )


def read_themed_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw incidents that currently have a theme, joined with their ``tema``."""
    return read_incidents(spark, data_dir).join(read_themes(spark, data_dir), "numero")


def read_regimes(
    spark: SparkSession, data_dir: str, tickets: DataFrame | None = None
) -> DataFrame:
    """Read ``numero`` and ``regime`` for tickets that currently have a regime."""
    return read_latest_predictions(spark, data_dir, "regime_labels", tickets).filter(
        "regime IS NOT NULL"
    )


def get_latest_forecasts(log: DataFrame) -> DataFrame:
    """Return the latest ``previsto`` per series, horizon and target date.

    A series is a shift, a regime or the overall total, as indicated by ``tipo``. Unrecognized shifts are dropped.
    """
    has_shift = F.isnotnull("turno")
    has_regime = F.isnotnull("regime")
    shift_text = F.col("turno")
    shift = first_match(
        (shift_text.contains(fragment), name)
        for fragment, name in SHIFT_FRAGMENTS.items()
    )
    series_columns = {
        "tipo": F.when(has_shift, "turno")
        .when(has_regime, "regime")
        .otherwise("total"),
        "serie": F.when(has_shift, shift)
        .when(has_regime, F.trim("regime"))
        .otherwise("total"),
    }
    return (
        log.withColumn("turno", fold("turno"))
        .withColumns(series_columns)
        .dropna(subset=["serie", "horizonte", "data_alvo"])
        .groupBy(*FORECAST_SERIES, "data_alvo")
        .agg(F.max_by("previsto", "seq").alias("previsto"))
    )


def read_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_forecasts(read_table(spark, data_dir, "forecast_log"))
