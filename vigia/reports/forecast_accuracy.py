"""Accuracy of published volume forecasts against actual incident counts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigia.functions.calendar import shift_code, shift_name
from vigia.functions.expressions import or_zero, percent, percent_above, percent_where
from vigia.functions.incident import is_noise
from vigia.operators.grids import unpivot_dimensions
from vigia.operators.metrics import forecast_error, compute_error_metrics
from vigia.operators.ranking import global_window, preceding_rows_window
from vigia.sources.logs import FORECAST_SERIES, read_forecasts, read_regimes
from vigia.sources.tables import read_incidents

# Error band settings: relative half-width when there is no history, its bounds, and the number of days shown.
DEFAULT_BAND = 0.12
MIN_BAND = 0.03
MAX_BAND = 0.6
BAND_DAYS = 60


def with_actuals(
    forecasts: DataFrame, incidents: DataFrame, regimes: DataFrame | None = None
) -> DataFrame:
    """Add ``real``, the number of incidents opened in each forecast's day and series; null for days not yet exported.

    If ``regimes`` is None, per-regime forecasts are excluded, which avoids joining the full label table.
    """
    first_target_date = forecasts.agg(F.min("data_alvo").cast("timestamp_ntz")).scalar()
    period_incidents = incidents.filter(F.col("aberto") >= first_target_date)
    group_cols = [
        F.to_date("aberto").alias("data_alvo"),
        shift_code("aberto").alias("shift"),
    ]
    series = {"total": F.lit("total"), "turno": shift_name("shift")}
    if regimes is None:
        forecasts = forecasts.filter("tipo != 'regime'")
        counts = period_incidents.groupBy(*group_cols).count()
    else:
        series["regime"] = F.col("regime")
        counts = (
            period_incidents.join(regimes, "numero", "left")
            .groupBy(*group_cols, "regime")
            .count()
        )
    join_keys = ["tipo", "serie", "data_alvo"]
    actuals = (
        unpivot_dimensions(counts, series, "data_alvo", "count")
        .withColumnsRenamed({"dimensao": "tipo", "valor": "serie"})
        .groupBy(join_keys)
        .agg(F.sum("count").alias("counted"))
    )
    # The full outer join keeps actuals without a forecast, which are needed to find the last exported date.
    is_exported = F.col("data_alvo") <= F.max(
        F.when(F.isnotnull("counted"), F.col("data_alvo"))
    ).over(global_window())
    return (
        forecasts.join(actuals, join_keys, "full")
        .select(
            *FORECAST_SERIES,
            "data_alvo",
            "previsto",
            F.when(is_exported, or_zero("counted")).alias("real")
        )
        .filter("horizonte IS NOT NULL")
    )


def forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join actual incident counts to the current forecast for each series, horizon and day.

    A series is the overall total, a shift or a regime. If a forecast was loaded more than once, the latest load
    is used. ``real`` is null for days after the last opening date in the export.
    """
    forecasts = read_forecasts(spark, data_dir)
    regimes = read_regimes(spark, data_dir)
    return with_actuals(forecasts, read_incidents(spark, data_dir), regimes)


def compute_forecast_accuracy(comparison: DataFrame) -> DataFrame:
    """Compute ``volume_forecast_accuracy`` from the output of ``with_actuals``."""
    actual = F.col("real")
    group_cols = [*FORECAST_SERIES, "dia_semana"]
    weekdays = F.explode(F.array(F.lit(-1), F.weekday("data_alvo")))
    pairs = comparison.dropna(subset=["previsto", "real"]).withColumn(
        "dia_semana", weekdays
    )
    within_tolerance_pct = percent_where(
        (actual > 0) & (10 * F.abs(forecast_error()) <= actual)
    )
    extra_metrics = [
        F.avg(forecast_error()).alias("vies"),
        F.when(F.max(actual) > 0, within_tolerance_pct).alias("dentro10"),
    ]
    return compute_error_metrics(pairs, group_cols, extra_metrics).select(
        *group_cols, "n", "mae", "rmse", "vies", "mape", "dentro10", "r2"
    )


def volume_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error of each published volume forecast, overall and by weekday.

    Returns one row per series, horizon and weekday (Monday 0; -1 for all days) with the standard error metrics,
    the bias (``vies``; positive for overforecasts) and the percentage of days within 10% of actual (``dentro10``).
    """
    return compute_forecast_accuracy(forecast_vs_actual(spark, data_dir))


def pct_above_historical_mean() -> Column:
    """Return the percentage by which a forecast exceeds its series' mean actual volume on earlier days."""
    return percent_above(
        "previsto",
        F.avg("real").over(preceding_rows_window(FORECAST_SERIES, "data_alvo")),
    )


def compute_error_band(comparison: DataFrame, days: int) -> DataFrame:
    """Compute ``forecast_error_band`` from the output of ``with_actuals``."""
    series_window = Window.partitionBy(FORECAST_SERIES)
    mean_relative_error = F.avg(F.try_divide(F.abs(forecast_error()), "real")).over(
        series_window
    )
    half_width = F.when(mean_relative_error > 0, mean_relative_error).otherwise(
        DEFAULT_BAND
    )
    history_cols = {
        "banda": F.least(F.greatest(half_width, F.lit(MIN_BAND)), F.lit(MAX_BAND)),
        "vs_media_pct": pct_above_historical_mean(),
        "age": F.datediff(F.max("data_alvo").over(series_window), "data_alvo"),
    }
    bounds = {
        "inferior": F.expr("previsto * (1 - banda)"),
        "superior": F.expr("previsto * (1 + banda)"),
    }
    is_outside = F.expr("real < inferior - 1e-6 OR real > superior + 1e-6")
    return (
        comparison.filter("previsto IS NOT NULL")
        .withColumns(history_cols)
        .filter(F.col("age") <= days)
        .withColumns(bounds)
        .select(
            *comparison.columns,
            "banda",
            *bounds,
            is_outside.alias("fora"),
            "vs_media_pct"
        )
    )


def forecast_error_band(
    spark: SparkSession, data_dir: str, days: int = BAND_DAYS
) -> DataFrame:
    """Add an error band to the latest forecasts and flag days whose actual volume falls outside it.

    The half-width is the series' mean relative error, clamped to between 3% and 60%, so a flagged day (``fora``)
    is not explained by typical forecast error. Returns one row per series, horizon and recent day.
    """
    return compute_error_band(forecast_vs_actual(spark, data_dir), days)


def roll_up_regime_forecasts(comparison: DataFrame) -> DataFrame:
    """Compute ``regime_forecast_rollup`` from the output of ``with_actuals``."""
    is_regime = F.col("tipo") == "regime"
    is_total = F.col("tipo") == "total"
    predicted = F.col("previsto")
    actual = F.col("real")
    daily_totals = comparison.groupBy("horizonte", "data_alvo").agg(
        F.bool_or(is_regime).alias("has_regimes"),
        F.sum(F.when(is_regime, predicted)).alias("soma_prevista"),
        F.sum(F.when(is_regime, actual)).alias("soma_real"),
        or_zero(F.sum(F.when(is_regime & ~is_noise("serie"), predicted))).alias(
            "humano"
        ),
        F.max(F.when(is_total, predicted)).alias("previsto_total"),
        F.max(F.when(is_total, F.abs(predicted - actual))).alias("erro_total"),
    )
    rollup_error = F.abs(F.col("soma_prevista") - F.col("soma_real"))
    total_error = F.col("erro_total")
    return daily_totals.filter("has_regimes").select(
        "horizonte",
        "data_alvo",
        "soma_prevista",
        "soma_real",
        "humano",
        percent("humano", "soma_prevista").alias("humano_pct"),
        "previsto_total",
        rollup_error.alias("erro_soma"),
        total_error,
        F.when(rollup_error < total_error, "soma")
        .when(rollup_error >= total_error, "total")
        .alias("melhor"),
    )


def regime_forecast_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the per-regime forecasts, report the volume needing manual work, and compare with the overall forecast.

    Returns one row per horizon and day. ``humano`` excludes the noise regimes and is the basis for staffing.
    ``melhor`` indicates whether the rollup or the overall forecast had the lower error.
    """
    return roll_up_regime_forecasts(forecast_vs_actual(spark, data_dir))
