"""Forecast daily incident volume by priority."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigia.domain import MEDIUM_PRIORITY, PRIORITIES
from vigia.forecasting.fitting import backtest, explode_horizons
from vigia.forecasting.learners import Boosting, Candidate, Ridge
from vigia.forecasting.series import KEYED_FEATURES, priority_series, training_row_count
from vigia.functions.expressions import lookup
from vigia.operators.grids import fill_missing_cells
from vigia.operators.metrics import compute_error_metrics
from vigia.session import checkpoint, run_concurrently
from vigia.sources.store import Store
from vigia.sources.tables import read_incidents

MIN_USABLE_DAYS = 40

MODELS = {
    "ridge": Candidate(Ridge(), KEYED_FEATURES),
    "boosting": Candidate(
        Boosting(trees=100, depth=3, rate=0.05, min_leaf=20), KEYED_FEATURES
    ),
}

_SERIES_KEYS = ["prioridade", "horizonte"]
_IS_USABLE = "lag_7 IS NOT NULL AND alvo_d7 IS NOT NULL"


def _skipped_priorities(series: DataFrame) -> DataFrame:
    counts = series.groupBy("prioridade").agg(
        F.count_if(F.expr(_IS_USABLE)).alias("dias")
    )
    return fill_missing_cells(counts, [], "prioridade", F.lit(list(PRIORITIES))).filter(
        F.col("dias") < MIN_USABLE_DAYS
    )


def forecast_priority_volume(incidents: DataFrame, store: Store) -> DataFrame:
    """Compute ``priority_volume_forecast`` for the given incidents."""
    series = checkpoint(priority_series(incidents))
    priority_window = Window.partitionBy("prioridade")
    usable_day_count = F.count("*").over(priority_window)
    backtest_cols = {
        "is_long_enough": usable_day_count >= MIN_USABLE_DAYS,
        "is_training": F.row_number().over(priority_window.orderBy("data"))
        <= training_row_count(usable_day_count),
        "candidato": lookup("prioridade", {MEDIUM_PRIORITY: "ridge"}, "boosting"),
    }
    eligible_df = (
        series.filter(_IS_USABLE).withColumns(backtest_cols).filter("is_long_enough")
    )
    predictions = backtest(
        explode_horizons(eligible_df, real="alvo"),
        _SERIES_KEYS,
        MODELS,
        F.col("is_training"),
    )
    forecasts = checkpoint(
        predictions.select(
            *_SERIES_KEYS, F.col("data").alias("data_base"), "real", "previsto"
        )
    )
    run_concurrently(
        store.spark,
        [
            lambda: store.report(
                "volume_por_prioridade", compute_error_metrics(forecasts, _SERIES_KEYS)
            ),
            lambda: store.report("prioridades_ignoradas", _skipped_priorities(series)),
        ],
    )
    return forecasts


def priority_volume_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and backtest D+1 and D+7 models per priority, since each priority requires different staff.

    Returns one row per priority, horizon and test day. Medium priority uses ridge regression; the others use
    gradient-boosted trees. Priorities with fewer than 40 usable days are skipped and reported alongside the saved
    error metrics.
    """
    return forecast_priority_volume(
        read_incidents(spark, data_dir), Store(spark, out_dir)
    )
