"""Incident theme reports: volume, criticality, team ownership and growth per type of problem.

Only incidents that currently have a theme are included.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigia.domain import REFERENCE_DAY
from vigia.functions.calendar import Period, hour_label, hours_of_day
from vigia.functions.expressions import (
    excess_traffic_light,
    alias_columns,
    or_zero,
    percent,
    percent_above,
    sum_where,
)
from vigia.functions.incident import (
    is_eligible,
    is_high_priority,
    opening_day,
    short_priority,
)
from vigia.operators.grids import unpivot_dimensions, collect_map
from vigia.operators.quantiles import exact_quantiles
from vigia.operators.ranking import global_window, leader
from vigia.reports.base import read_base
from vigia.reports.slicers import with_slicers
from vigia.session import checkpoint
from vigia.sources.logs import read_regimes, read_themed_incidents, read_themes
from vigia.sources.tables import read_incidents, read_table

# Rates based on fewer incidents than this are unreliable and are left null.
MIN_RATE_SAMPLE_SIZE = 10

RECENT_DAYS = 30


def reliable_rate(numerator: Column, denominator: Column) -> Column:
    """Return a percentage, or null if ``denominator`` is below the minimum sample size."""
    return F.when(denominator >= MIN_RATE_SAMPLE_SIZE, percent(numerator, denominator))


def is_above_median(metric: str) -> Column:
    """Check whether ``metric`` exceeds its median across themes. Expects one row per theme."""
    return F.col(metric) > F.median(metric).over(global_window())


def with_theme_names(per_theme: DataFrame, theme_names: DataFrame) -> DataFrame:
    """Add ``nome`` and ``saturacao``, defaulting to 'Tema N' and false for unnamed themes."""
    name = F.coalesce("nome", F.format_string("Tema %d", "tema"))
    return (
        per_theme.join(theme_names, "tema", "left")
        .withColumn("nome", name)
        .fillna({"saturacao": False})
    )


def build_theme_profiles(
    base: DataFrame, themes: DataFrame, theme_names: DataFrame
) -> DataFrame:
    """Build per-theme metrics, scanning the joined incidents once to pre-aggregate by theme and duration."""
    flags = {
        "high": is_high_priority(),
        "children": F.col("tem_pai") == 1,
        "eligible": is_eligible(),
        "late": is_eligible() & (F.col("kpi_violado") == 1),
    }
    counts = checkpoint(
        base.select("numero", "segundos", *alias_columns(flags))
        .join(themes, "numero")
        .groupBy("tema", "segundos")
        .agg(
            F.count("*").alias("count"),
            *(F.count_if(name).alias(name) for name in flags)
        )
    )
    metrics = counts.groupBy("tema").agg(
        F.sum("count").alias("incidentes"),
        percent(F.sum("high"), F.sum("count")).alias("pct_p2"),
        percent(F.sum("children"), F.sum("count")).alias("pct_com_pai"),
        F.sum("eligible").alias("elegiveis"),
        reliable_rate(F.sum("late"), F.sum("eligible")).alias("violacao_pct"),
    )
    medians = exact_quantiles(
        counts, ["tema"], "segundos", {"median": 0.5}, weight="count"
    )
    median_hours = or_zero(F.col("median") / 3600)
    return with_theme_names(metrics.join(medians, "tema", "left"), theme_names).select(
        "tema",
        "nome",
        "saturacao",
        "incidentes",
        "pct_p2",
        "pct_com_pai",
        median_hours.alias("mediana_h"),
        (F.col("incidentes") * median_hours).alias("horas_estimadas"),
        "elegiveis",
        "violacao_pct",
        is_above_median("incidentes").alias("muito_volume"),
        is_above_median("pct_p2").alias("muito_risco"),
    )


@with_slicers
def theme_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each theme by volume, criticality, effort and violations, to prioritize improvement projects.

    Effort is the incident count times the median duration in hours, which is robust to a few stale tickets.
    ``muito_volume`` and ``muito_risco`` assign each theme to a quadrant by flagging whether its incident count and
    its high-priority share exceed the median across themes.
    """
    theme_names = read_table(spark, data_dir, "theme_names")
    return build_theme_profiles(
        read_base(spark, data_dir), read_themes(spark, data_dir), theme_names
    )


def _count_by_dimension(themed_incidents: DataFrame, regimes: DataFrame) -> DataFrame:
    combinations = (
        themed_incidents.join(regimes, "numero", "left")
        .groupBy(
            "tema",
            "prioridade",
            "grupo_designado",
            "regime",
            F.hour("aberto").alias("hour"),
        )
        .count()
    )
    dimensions = {
        "prio": short_priority(),
        "equipe": F.col("grupo_designado"),
        "regime": F.col("regime"),
        "hora": hour_label("hour"),
    }
    unpivoted = unpivot_dimensions(combinations, dimensions, "tema", "count")
    return unpivoted.groupBy("dimensao", "valor", "tema").agg(
        F.sum("count").alias("count")
    )


def compute_theme_mix(themed_incidents: DataFrame, regimes: DataFrame) -> DataFrame:
    """Compute incident counts and shares per theme and dimension value.

    Each value's counts are collected into a map by theme, then expanded to every theme in its dimension.
    """
    counts = checkpoint(_count_by_dimension(themed_incidents, regimes))
    totals = (
        counts.groupBy("dimensao", "tema")
        .agg(F.sum("count").alias("count"))
        .groupBy("dimensao")
        .agg(collect_map("tema", "count").alias("totals"))
    )
    all_hours = themed_incidents.sparkSession.tvf.explode(hours_of_day()).select(
        F.lit("hora").alias("dimensao"), hour_label("col").alias("valor")
    )
    count = or_zero(F.col("known")[F.col("tema")])
    return (
        counts.unionByName(all_hours, allowMissingColumns=True)
        .groupBy("dimensao", "valor")
        .agg(collect_map("tema", "count").alias("known"))
        .join(totals, "dimensao")
        .select(
            "dimensao", "valor", "known", F.explode("totals").alias("tema", "total")
        )
        .select(
            "tema",
            "dimensao",
            "valor",
            count.alias("incidentes"),
            percent(count, "total").alias("pct"),
        )
    )


@with_slicers
def theme_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break each theme down by priority, team, regime and hour of day.

    Returns a zero-filled crosstab per dimension in long format. ``pct`` sums to 100 per theme and dimension, so
    that small and large themes can be compared in one heat map.
    """
    return compute_theme_mix(
        read_themed_incidents(spark, data_dir), read_regimes(spark, data_dir)
    )


def compute_team_concentration(themed_incidents: DataFrame) -> DataFrame:
    """Compute ``theme_team_concentration`` from incidents with a ``tema`` column."""
    team_counts = (
        themed_incidents.filter("grupo_designado IS NOT NULL")
        .groupBy("tema", "grupo_designado")
        .count()
    )
    total = F.sum("count")
    return team_counts.groupBy("tema").agg(
        total.alias("incidentes"),
        F.count("*").alias("equipes"),
        leader("grupo_designado", "count").alias("equipe_lider"),
        percent(F.max("count"), total).alias("lider_pct"),
        (total**2 / F.sum(F.col("count") ** 2)).alias("equipes_efetivas"),
    )


@with_slicers
def theme_team_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each theme depends on a single team, to find a natural owner or a bottleneck.

    Returns one row per theme with its team count, top team and that team's share. ``equipes_efetivas`` is the
    number of equally loaded teams that would give the same concentration (the inverse Herfindahl index).
    """
    return compute_team_concentration(read_themed_incidents(spark, data_dir))


def last_week(day: date) -> Period:
    return Period.ending(day, 7)


def three_weeks_before(day: date) -> Period:
    return Period.ending(day - timedelta(days=7), 21)


def weekly_growth(last_week_count: Column, prior_three_weeks_count: Column) -> Column:
    """Return the percentage change in the last week's daily rate relative to the previous three weeks."""
    return percent_above(3 * last_week_count, prior_three_weeks_count)


def compute_theme_trends(themed_incidents: DataFrame, period: Period) -> DataFrame:
    """Compute ``theme_trend`` from incidents with a ``tema`` column, as of the last day of ``period``."""
    is_past = F.col("data") < period.last
    active_days = F.max(F.max(F.when(is_past, F.col("day_number")))).over(
        global_window()
    )
    per_theme = (
        themed_incidents.filter(period.holds("aberto"))
        .groupBy("tema", opening_day())
        .count()
        .withColumn("day_number", F.dense_rank().over(Window.orderBy("data")))
        .groupBy("tema")
        .agg(
            sum_where(~is_past, "count").alias("no_dia"),
            sum_where(is_past, "count").alias("past_total"),
            F.coalesce(active_days, F.lit(1)).alias("past_days"),
            sum_where(last_week(period.last).holds("data"), "count").alias("recent"),
            sum_where(three_weeks_before(period.last).holds("data"), "count").alias(
                "before"
            ),
        )
    )
    return per_theme.select(
        "tema",
        "no_dia",
        (F.col("past_total") / F.col("past_days")).alias("media"),
        excess_traffic_light("no_dia", "past_total", "past_days").alias("cor"),
        (F.col("recent") / 7).alias("ultimos_7"),
        (F.col("before") / 21).alias("anteriores_21"),
        weekly_growth(F.col("recent"), F.col("before")).alias("crescimento_pct"),
    )


@with_slicers
def theme_trend(
    spark: SparkSession, data_dir: str, day: date = REFERENCE_DAY
) -> DataFrame:
    """Identify themes with above-normal volume on ``day``, or with growth in the week ending on it.

    Returns one row per theme seen in the last 30 days. ``no_dia`` is rated against the theme's mean over the prior
    days on which any theme had an incident. Growth compares the last week's daily rate with the previous three weeks.
    """
    period = Period.ending(day, RECENT_DAYS)
    recent = read_incidents(spark, data_dir).filter(period.holds("aberto"))
    return compute_theme_trends(
        recent.join(read_themes(spark, data_dir, recent), "numero"), period
    )
