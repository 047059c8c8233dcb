"""Build incident count time series with lags, moving averages and forecast targets.

Incidents are aggregated by day before any window function, so series length is bounded by the date range. ``qtd``
is the daily count, and ``tem_am`` is the fraction of those incidents raised by the application probe.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigia.domain import HORIZONS, PRIORITIES, SERIES_START
from vigia.functions.calendar import (
    midnight,
    shift_code,
    shift_codes,
    shift_name,
    weekend_flag,
)
from vigia.functions.expressions import alias_columns, integer_divide
from vigia.functions.incident import opening_day, probe_alert_flag
from vigia.operators.grids import fill_missing_cells, fill_missing_days
from vigia.operators.ranking import global_window
from vigia.session import checkpoint
from vigia.sources.logs import read_regimes
from vigia.sources.store import Store
from vigia.sources.tables import read_incidents

TRAINING_PCT = 80

# Feature columns for the per-regime and per-priority models.
KEYED_FEATURES = ("lag_1", "lag_7", "media_7d", "tem_am", "mes", "dia_semana")


def filter_series_incidents(
    incidents: DataFrame, start: date = SERIES_START
) -> DataFrame:
    """Filter to the incidents used for forecasting: those opened on or after ``start``."""
    return incidents.filter(F.col("aberto") >= midnight(start))


def training_row_count(total_rows: Column) -> Column:
    """Return the training set size for ``total_rows`` rows; the later rows form the test set."""
    return integer_divide(TRAINING_PCT * total_rows, 100)


def _chronological_split(*order_by: str) -> Column:
    is_train = F.row_number().over(Window.orderBy(*order_by)) <= training_row_count(
        F.count("*").over(global_window())
    )
    return F.when(is_train, "treino").otherwise("teste")


def _calendar_features() -> dict[str, Column]:
    return {"mes": F.month("data"), "dia_semana": F.weekday("data")}


def _rolling_aggregate(
    aggregate: Column, window_size: int, by: Sequence[str] = ()
) -> Column:
    """Aggregate the last ``window_size`` rows, including the current row; null until the window is full."""
    window = Window.partitionBy(*by).orderBy("data")
    return F.when(
        F.row_number().over(window) >= window_size,
        aggregate.over(window.rowsBetween(1 - window_size, 0)),
    )


def _openings(incidents: DataFrame, start: date, *columns: str) -> DataFrame:
    return filter_series_incidents(incidents, start).select(
        *columns, opening_day(), probe_alert_flag().alias("tem_am")
    )


def _daily_counts(incidents: DataFrame, *by: str) -> DataFrame:
    return incidents.groupBy(*by, "data").agg(
        F.count("*").alias("qtd"), F.avg("tem_am").alias("tem_am")
    )


def daily_features(
    incidents: DataFrame, start: date = SERIES_START, with_empty_days: bool = False
) -> DataFrame:
    """Build features and targets for each day with incidents, or for every day if ``with_empty_days`` is set.

    ``data_d1`` and ``data_d7`` hold the target dates.
    """
    counts = _daily_counts(_openings(incidents, start))
    window = Window.orderBy("data")
    features = {f"lag_{n}": F.lag("qtd", n).over(window) for n in (1, 2, 7, 14, 30)}
    features |= {
        f"media_{n}d": _rolling_aggregate(F.avg("qtd"), n) for n in (3, 7, 14, 30)
    }
    features |= {"std_7d": _rolling_aggregate(F.stddev("qtd"), 7)}
    trend_features = {
        "trend_7_30": F.col("media_7d") - F.col("media_30d"),
        "variacao_1d": F.col("lag_1") - F.col("lag_2"),
        "variacao_7d": F.col("lag_1") - F.col("lag_7"),
    }
    targets = {f"target_d{n}": F.lead("qtd", n).over(window) for n in HORIZONS.values()}
    targets |= {f"data_d{n}": F.lead("data", n).over(window) for n in HORIZONS.values()}
    days = fill_missing_days(counts) if with_empty_days else counts
    return days.withColumns(features).withColumns(
        trend_features | _calendar_features() | targets
    )


def daily_series(incidents: DataFrame, start: date = SERIES_START) -> DataFrame:
    """Return days with complete features and targets, with the train/test split label in ``conjunto``."""
    complete_df = daily_features(incidents, start).filter(
        "lag_30 IS NOT NULL AND target_d7 IS NOT NULL"
    )
    return complete_df.withColumn("conjunto", _chronological_split("data"))


def daily_series_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the daily series used to train the total volume models and export it as CSV.

    Returns one row per day with incidents, excluding the first 30 and last 7, which lack a feature or target. Lags,
    rolling statistics and targets skip days without incidents, and rolling statistics include the current day.
    The first 80% of rows form the training set, so a model is never tested on data older than its training data.
    """
    series = checkpoint(
        daily_series(read_incidents(spark, data_dir)).drop("data_d1", "data_d7")
    )
    Store(spark, out_dir).export("serie_diaria_csv", series)
    return series


def shift_series(incidents: DataFrame, start: date = SERIES_START) -> DataFrame:
    """Compute ``shift_series_features`` for the given incidents."""
    shifts = filter_series_incidents(incidents, start).groupBy(
        opening_day(), shift_code("aberto").alias("turno_code")
    )
    counts = fill_missing_cells(
        shifts.agg(F.count("*").alias("qtd")), ["data"], "turno_code", shift_codes()
    )
    window = Window.partitionBy("turno_code").orderBy("data")
    features = {f"lag_{n}": F.lag("qtd", n).over(window) for n in (1, 7, 14)}
    features |= {
        f"media_{n}d": F.avg("qtd").over(window.rowsBetween(-n, -1)) for n in (7, 14)
    }
    features |= _calendar_features() | {"fim_de_semana": weekend_flag("data")}
    return (
        fill_missing_days(counts, ["turno_code"])
        .select(
            "data",
            shift_name("turno_code").alias("turno"),
            "turno_code",
            "qtd",
            *alias_columns(features),
        )
        .filter("lag_14 IS NOT NULL")
        .withColumn("conjunto", _chronological_split("data", "turno_code"))
    )


def shift_series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gap-filled series of incident counts per day and shift used to train the shift models.

    Returns one row per calendar day and shift, excluding the first 14 days. Each row's count is the target, so lags
    and moving averages use only the same shift on earlier days. The first 80% of rows form the training set.
    """
    return shift_series(read_incidents(spark, data_dir))


def _with_lags_and_targets(days: DataFrame, key: str) -> DataFrame:
    window = Window.partitionBy(key).orderBy("data")
    features = {f"lag_{n}": F.lag("qtd", n).over(window) for n in (1, 7)} | {
        "media_7d": _rolling_aggregate(F.avg("qtd"), 7, [key])
    }
    targets = {f"alvo_d{n}": F.lead("qtd", n).over(window) for n in HORIZONS.values()}
    return days.withColumns(features | _calendar_features() | targets)


def regime_series(
    incidents: DataFrame, regimes: DataFrame, start: date = SERIES_START
) -> DataFrame:
    """Build one daily series per regime.

    Titles are reduced to the probe alert flag before the join with ``regimes`` to avoid shuffling them.
    """
    labelled_df = _openings(incidents, start, "numero").join(regimes, "numero")
    days = fill_missing_days(
        _daily_counts(labelled_df, "regime"), ["regime"], shared_calendar=True
    )
    return _with_lags_and_targets(days, "regime")


def regime_series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gap-filled daily series used to train the models for each published regime.

    All regimes share one date range so their forecasts can be summed. Returns one row per regime and day, with lags,
    the 7-day moving average and the D+1 and D+7 targets. Values that need dates outside the range are null.
    """
    return regime_series(read_incidents(spark, data_dir), read_regimes(spark, data_dir))


def priority_series(incidents: DataFrame, start: date = SERIES_START) -> DataFrame:
    """Build one daily series per standard priority, from that priority's first to last incident date."""
    valid_df = _openings(incidents, start, "prioridade").filter(
        F.col("prioridade").isin(*PRIORITIES)
    )
    return _with_lags_and_targets(
        fill_missing_days(_daily_counts(valid_df, "prioridade"), ["prioridade"]),
        "prioridade",
    )
