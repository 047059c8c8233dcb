"""Workload regime reports: regime profiles and incident volume by day, hour and team."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigia.domain import REFERENCE_DAY
from vigia.functions.calendar import Period, hour_label, hours_of_day
from vigia.functions.expressions import percent, sum_where
from vigia.functions.incident import is_high_priority, is_noise, opening_day
from vigia.operators.grids import (
    unpivot_dimensions,
    collect_in_order,
    fill_missing_cells,
)
from vigia.operators.quantiles import exact_quantiles
from vigia.operators.ranking import global_window, top
from vigia.reports.base import read_base
from vigia.reports.slicers import with_slicers
from vigia.session import checkpoint
from vigia.sources.logs import read_regimes
from vigia.sources.tables import read_incidents

TOP_N_CATEGORIES = 3
TOP_N_TEAMS = 10

_LABEL_COLUMNS = ["visao", "rotulo"]


def build_regime_profiles(base: DataFrame, regimes: DataFrame) -> DataFrame:
    """Build regime profiles from counts by (regime, category) and (regime, duration), computed in a single scan."""
    flags = [
        is_high_priority().alias("high"),
        (F.col("aberto_por") == "Manual").alias("manual"),
    ]
    counts = checkpoint(
        base.select("numero", "categoria", "segundos", *flags)
        .join(regimes, "numero")
        .groupingSets(
            [["regime", "categoria"], ["regime", "segundos"]],
            "regime",
            "categoria",
            "segundos",
        )
        .agg(
            F.count("*").alias("count"),
            F.count_if("high").alias("high"),
            F.count_if("manual").alias("manual"),
        )
    )
    category_counts = counts.filter("categoria IS NOT NULL")
    incident_count = F.sum("count")
    volume = category_counts.groupBy("regime").agg(
        incident_count.alias("incidentes"),
        percent(incident_count, F.sum(incident_count).over(global_window())).alias(
            "pct_volume"
        ),
        percent(F.sum("high"), incident_count).alias("pct_p2"),
        percent(F.sum("manual"), incident_count).alias("pct_manual"),
    )
    medians = exact_quantiles(
        counts, ["regime"], "segundos", {"median": 0.5}, weight="count"
    )
    median_hours = medians.selectExpr("regime", "median / 3600 AS mediana_h")
    top_categories = (
        top(
            category_counts,
            TOP_N_CATEGORIES,
            [F.desc("count"), "categoria"],
            ["regime"],
        )
        .groupBy("regime")
        .agg(collect_in_order("categoria").alias("categorias"))
    )
    return volume.join(median_hours, "regime", "left").join(top_categories, "regime")


@with_slicers
def regime_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each published regime to distinguish automated noise from work that needs manual handling.

    Returns one row per regime with its incident count, share of total volume, percentages of high-priority and
    manually opened incidents, median resolution time in hours, and three most frequent categories.
    """
    return build_regime_profiles(
        read_base(spark, data_dir), read_regimes(spark, data_dir)
    )


def _build_display_labels(cells: DataFrame, period: Period) -> DataFrame:
    """Return labels for the busiest teams and for every day and hour, including those with no incidents."""
    explode = cells.sparkSession.tvf.explode
    days = explode(period.days()).select(F.lit("dia"), F.col("col").cast("string"))
    hours = explode(hours_of_day()).select(F.lit("hora"), hour_label("col"))
    teams = (
        cells.filter("visao = 'equipe'")
        .groupBy(_LABEL_COLUMNS)
        .agg(F.sum("count").alias("count"))
    )
    return (
        top(teams, TOP_N_TEAMS, [F.desc("count"), "rotulo"])
        .select(_LABEL_COLUMNS)
        .union(days)
        .union(hours)
    )


def compute_regime_workload(incidents: DataFrame, period: Period) -> DataFrame:
    """Compute ``regime_workload`` from incidents with a ``regime`` column. All three views share one aggregate."""
    hour = F.when(F.to_date("aberto") == period.last, F.hour("aberto"))
    recent = incidents.filter(period.holds("aberto"))
    counts = checkpoint(
        recent.groupBy(
            "regime", "grupo_designado", opening_day(), hour.alias("hour")
        ).count()
    )
    views = {
        "dia": F.col("data").cast("string"),
        "hora": hour_label("hour"),
        "equipe": F.col("grupo_designado"),
    }
    cells = unpivot_dimensions(counts, views, "regime", "count").toDF(
        "regime", "count", *_LABEL_COLUMNS
    )
    label_counts = (
        _build_display_labels(cells, period)
        .join(cells, _LABEL_COLUMNS, "left")
        .groupBy(*_LABEL_COLUMNS, "regime")
        .agg(F.sum("count").alias("incidentes"))
    )
    grid = fill_missing_cells(
        label_counts,
        _LABEL_COLUMNS,
        "regime",
        counts.agg(F.collect_set("regime")).scalar(),
    )
    non_noise_count = sum_where(~is_noise("regime"), "incidentes").over(
        Window.partitionBy(_LABEL_COLUMNS)
    )
    return grid.withColumn("fora_do_ruido", non_noise_count)


@with_slicers
def regime_workload(
    spark: SparkSession, data_dir: str, day: date = REFERENCE_DAY, days: int = 30
) -> DataFrame:
    """Break down recent incident volume per regime by time and team, so staffing plans can exclude noise.

    Covers three views (``visao``): each of the ``days`` up to ``day``, the hours of that day, and the ten busiest
    teams. Returns one zero-filled row per view, label and regime. ``fora_do_ruido`` totals the non-noise regimes.
    """
    period = Period.ending(day, days)
    recent = read_incidents(spark, data_dir).filter(period.holds("aberto"))
    return compute_regime_workload(
        recent.join(read_regimes(spark, data_dir, recent), "numero"), period
    )
