"""Asset reliability reports: recurring failures, relapses after a fix and time between failures.

All reports exclude incidents whose asset is missing or a placeholder.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigia.domain import REFERENCE_DAY, REPEAT_HOURS
from vigia.functions.calendar import Period, seconds_between
from vigia.functions.expressions import (
    bucketize,
    alias_columns,
    or_zero,
    percent,
    traffic_light,
)
from vigia.functions.incident import is_self_closed, opening_day
from vigia.operators.grids import collect_map
from vigia.operators.ranking import top, with_row_number
from vigia.operators.timelines import (
    count_daily_repeats,
    build_storm_intervals,
    with_item,
    with_recurrence_flag,
    with_storm_start,
)
from vigia.sources.tables import read_incidents
from vigia.warehouse.silver import read_silver

# Minimum sample sizes (failure episodes, handled incidents) for a meaningful median or rate.
MIN_EPISODES = 3
MIN_HANDLED = 10

TOP_N_FAILING_ITEMS = 8

# HyperLogLog sketches with 2^14 registers estimate distinct counts with a standard error below 1%.
SKETCH_BITS = 14


def filter_item_failures(incidents: DataFrame, period: Period) -> DataFrame:
    """Return the incidents opened in ``period`` that reference an asset."""
    return with_item(incidents.filter(period.holds("aberto")))


def compute_item_recurrence(silver: DataFrame, period: Period) -> DataFrame:
    """Compute ``item_recurrence`` from silver rows for the given period."""
    aggregations = {
        "incidentes": F.count("*"),
        "dias": F.size(F.collect_set(F.to_date("aberto"))).cast("bigint"),
        "recaidas": F.count_if("recaida"),
        "produto": F.mode("produto", deterministic=True),
        "equipe": F.mode("grupo_designado", deterministic=True),
    }
    items = (
        with_recurrence_flag(filter_item_failures(silver, period))
        .groupBy("item")
        .agg(*alias_columns(aggregations))
    )
    return with_row_number(items, [F.desc("incidentes"), "item"]).select(
        "item", "posicao", *aggregations
    )


def item_recurrence(
    spark: SparkSession, data_dir: str, day: date = REFERENCE_DAY, days: int = 30
) -> DataFrame:
    """Rank assets by recent failure count to identify candidates for a permanent fix.

    Returns one row per asset over the ``days`` up to ``day`` with its incident count, number of days with failures,
    most frequent product and team, and relapse count (next incident opened within a day of the resolution).
    """
    return compute_item_recurrence(
        read_silver(spark, data_dir), Period.ending(day, days)
    )


def compute_time_between_failures(incidents: DataFrame, period: Period) -> DataFrame:
    """Compute ``item_mtbf``. The median's input is bounded, as an item has at most one episode per storm gap."""
    previous_start = F.lag("inicio").over(Window.partitionBy("item").orderBy("inicio"))
    return (
        with_storm_start(build_storm_intervals(filter_item_failures(incidents, period)))
        .filter("inicia")
        .withColumn("gap", seconds_between(previous_start, "inicio"))
        .groupBy("item")
        .agg(F.count("*").alias("episodios"), (F.median("gap") / 3600).alias("mtbf_h"))
        .filter(F.col("episodios") >= MIN_EPISODES)
        .withColumn(
            "cor", bucketize("mtbf_h", {"verde": 72, "amarelo": 24}, "vermelho")
        )
    )


def item_mtbf(
    spark: SparkSession, data_dir: str, day: date = REFERENCE_DAY, days: int = 30
) -> DataFrame:
    """Measure the median time between failures per asset.

    Alerts are sessionized into episodes with a 30-minute gap, so a burst counts as a single failure. Returns one
    row per asset with at least three episodes, flagged red if the median is under 24 hours.
    """
    return compute_time_between_failures(
        read_incidents(spark, data_dir), Period.ending(day, days)
    )


def compute_weekly_repeats(incidents: DataFrame, period: Period) -> DataFrame:
    """Compute ``weekly_repeat_rate``, with a one-week lookback to detect repeats at the start of ``period``."""
    period_with_lookback = Period(
        period.first - timedelta(hours=REPEAT_HOURS), period.last
    )
    is_human = ~is_self_closed()
    first_is_human = F.min_by(is_human, F.struct("aberto", "numero"))
    extra_aggregations = [
        F.count_if(is_human).alias("humanos"),
        first_is_human.alias("first_is_human"),
    ]
    total_count = F.sum("incidentes")
    human_count = F.sum("humanos")
    new_human_count = F.count_if(F.col("inedito") & F.col("first_is_human"))
    return (
        count_daily_repeats(
            filter_item_failures(incidents, period_with_lookback),
            ["item"],
            extra_aggregations,
        )
        .filter(F.col("data") >= period.first)
        .groupBy(F.trunc("data", "week").alias("semana"))
        .agg(
            total_count.alias("incidentes"),
            percent(total_count - F.count_if("inedito"), total_count).alias(
                "repeticao_pct"
            ),
            human_count.alias("humanos"),
            percent(human_count - new_human_count, human_count).alias(
                "repeticao_humana_pct"
            ),
        )
    )


def weekly_repeat_rate(
    spark: SparkSession, data_dir: str, day: date = REFERENCE_DAY, days: int = 84
) -> DataFrame:
    """Track the weekly percentage of incidents that repeat on the same asset within seven days.

    A rate that does not decline indicates unresolved root causes. Returns one row per week, keyed by its Monday,
    with rates for all incidents and for manually handled ones.
    """
    return compute_weekly_repeats(
        read_incidents(spark, data_dir), Period.ending(day, days)
    )


def compute_team_relapse_rate(silver: DataFrame, period: Period) -> DataFrame:
    """Compute ``team_relapse_rate`` from silver rows for the given period."""
    handled = F.col("tratados")
    relapsed = F.col("recaidas")
    metrics = {
        "recaida_pct": percent(relapsed, handled),
        "cor": traffic_light(100 * relapsed, 10 * handled, 25 * handled),
    }
    return (
        with_recurrence_flag(filter_item_failures(silver, period))
        .filter(
            F.isnotnull("resolvido")
            & F.isnotnull("grupo_designado")
            & ~is_self_closed()
        )
        .groupBy("grupo_designado")
        .agg(F.count("*").alias("tratados"), F.count_if("recaida").alias("recaidas"))
        .filter(handled >= MIN_HANDLED)
        .withColumns(metrics)
    )


def team_relapse_rate(
    spark: SparkSession, data_dir: str, day: date = REFERENCE_DAY, days: int = 30
) -> DataFrame:
    """Report how often an asset failed again within a day of a manual fix, per team.

    A relapse is attributed to the team that made the fix, regardless of who is assigned the next incident. Returns
    one row per team with at least ten manual fixes, flagged yellow from 10% and red from 25%.
    """
    return compute_team_relapse_rate(
        read_silver(spark, data_dir), Period.ending(day, days)
    )


def build_failure_calendar(incidents: DataFrame, period: Period) -> DataFrame:
    """Build ``item_day_matrix`` in a single scan by collecting each item's daily counts into a map before ranking."""
    items = (
        filter_item_failures(incidents, period)
        .groupBy("item", opening_day())
        .count()
        .groupBy("item")
        .agg(
            F.sum("count").alias("total"), collect_map("data", "count").alias("per_day")
        )
    )
    return (
        top(items, TOP_N_FAILING_ITEMS, [F.desc("total"), "item"])
        .withColumn("data", F.explode(period.days()))
        .select(
            "item",
            "data",
            "posicao",
            or_zero(F.col("per_day")[F.col("data")]).alias("incidentes"),
        )
    )


def item_day_matrix(
    spark: SparkSession, data_dir: str, day: date = REFERENCE_DAY, days: int = 14
) -> DataFrame:
    """Report daily failure counts for the top eight failing assets, to distinguish chronic faults from spikes.

    Returns one zero-filled row per asset for each of the ``days`` up to ``day``, with the asset's rank.
    """
    return build_failure_calendar(
        read_incidents(spark, data_dir), Period.ending(day, days)
    )


def estimate_rolling_distinct_items(incidents: DataFrame, days: int) -> DataFrame:
    """Estimate rolling distinct item counts, exploding daily HLL sketches across windows instead of raw rows."""
    estimate = F.least(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.sum("opened")
    )
    return (
        with_item(incidents)
        .groupBy(F.to_date("aberto").alias("opened_on"))
        .agg(
            F.count("*").alias("opened"),
            F.hll_sketch_agg("item", SKETCH_BITS).alias("sketch"),
        )
        .withColumn(
            "data",
            F.explode(F.sequence("opened_on", F.date_add("opened_on", days - 1))),
        )
        .groupBy("data")
        .agg(
            F.sum("opened").alias("incidentes"),
            estimate.alias("itens"),
            F.max("opened_on").alias("last_opening"),
        )
        .filter("last_opening = data")
        .drop("last_opening")
    )


def failing_items_approx(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Estimate the rolling count of distinct failing assets, to distinguish widespread issues from repeated alerts.

    Returns one row per day with failures, with the exact incident count over the trailing ``days`` and an
    approximate distinct asset count that is typically within 1%.
    """
    return estimate_rolling_distinct_items(read_incidents(spark, data_dir), days)
