"""Volume jump reports: when the level shifted, which incidents account for it, and whether they are new."""

from datetime import date
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigia.functions.calendar import Period
from vigia.functions.expressions import (
    alias_columns,
    or_zero,
    percent,
    percent_above,
    sum_where,
)
from vigia.functions.incident import opening_day
from vigia.operators.grids import fill_missing_days
from vigia.operators.ranking import top
from vigia.session import checkpoint
from vigia.sources.tables import read_incidents
from vigia.warehouse.silver import read_silver

# The month in which volume jumped, and the number of comparison months on each side.
JUMP_MONTH = date(2025, 9, 1)
COMPARED_MONTHS = 3

PROFILE_COLUMNS = ["produto", "grupo_designado", "categoria", "status", "aberto_por"]
TOP_N_TITLES = 10

# Level shift thresholds: the ratio between the two means, and their difference in Poisson standard deviations.
MIN_LEVEL_FACTOR = 1.5
MIN_LEVEL_DEVIATIONS = 5

# Shorter runs, such as a weekend at the end of the data, do not count as a level.
MIN_LEVEL_DAYS = 3


def detect_level_shifts(incidents: DataFrame, days: int) -> DataFrame:
    """Compute ``volume_level_shifts`` from ``incidents``, using rolling windows over daily counts."""
    daily_counts = fill_missing_days(
        incidents.filter("aberto IS NOT NULL").groupBy(opening_day()).count()
    )
    date_window = Window.orderBy("data")
    windows = {
        "before": date_window.rowsBetween(-days, -1),
        "after": date_window.rowsBetween(0, days - 1),
    }
    rolling_aggs = {
        name: F.sum("count").over(window) for name, window in windows.items()
    }
    rolling_aggs |= {
        f"days_{name}": F.count("*").over(window) for name, window in windows.items()
    }
    sum_before, sum_after, days_before, days_after = (
        F.col(name).cast("double") for name in rolling_aggs
    )
    total_days = days_before + days_after
    # Squared difference between the two means, weighted by the number of days in each window.
    shift_score = (sum_after * days_before - sum_before * days_after) ** 2 / (
        days_before * days_after * total_days
    )
    max_score_date = F.min_by("data", F.struct(-shift_score, "data")).over(
        date_window.rowsBetween(-days, days)
    )
    old_mean = sum_before / days_before
    new_mean = sum_after / days_after
    is_large = F.greatest(old_mean, new_mean) >= MIN_LEVEL_FACTOR * F.least(
        old_mean, new_mean
    )
    is_significant = (
        shift_score > MIN_LEVEL_DEVIATIONS**2 * (sum_before + sum_after) / total_days
    )
    is_sustained = F.least(days_before, days_after) >= min(days, MIN_LEVEL_DAYS)
    metrics = {
        "media_antes": old_mean,
        "media_depois": new_mean,
        "variacao_pct": percent_above(new_mean, old_mean),
    }
    return (
        daily_counts.withColumns(rolling_aggs)
        .filter(days_before > 0)
        .withColumn("sharpest", max_score_date)
        .filter(
            (F.col("data") == F.col("sharpest"))
            & is_large
            & is_significant
            & is_sustained
        )
        .select("data", *alias_columns(metrics))
    )


def volume_level_shifts(
    spark: SparkSession, data_dir: str, days: int = 28
) -> DataFrame:
    """Detect change points in daily volume, as the starting point for explaining a jump.

    Each date is tested by comparing the ``days`` before it with the ``days`` starting on it, truncated to the
    available data. Returns one row, with both daily means, per date where the shift is a local maximum, at least a
    factor of 1.5, statistically significant and observed for at least three days on each side.
    """
    return detect_level_shifts(read_incidents(spark, data_dir), days)


def _jump_period_filters(month: date) -> dict[str, Column]:
    """Return filters for incidents opened before, during and after the jump month."""
    return {
        "antes": Period.of_months(month, -COMPARED_MONTHS, -1).holds("aberto"),
        "durante": Period.of_months(month, 0, 0).holds("aberto"),
        "depois": Period.of_months(month, 1, COMPARED_MONTHS).holds("aberto"),
    }


def compute_jump_attribution(silver: DataFrame, month: date) -> DataFrame:
    """Compute ``volume_jump_attribution``, pre-aggregating by all dimensions so that only counts are unpivoted."""
    periods = _jump_period_filters(month)
    # Keep null values until the end so that each dimension sums to the overall growth.
    counts = checkpoint(
        silver.filter(reduce(or_, periods.values()))
        .groupBy(PROFILE_COLUMNS)
        .agg(
            *(F.count_if(in_period).alias(name) for name, in_period in periods.items())
        )
        .unpivot(list(periods), PROFILE_COLUMNS, "dimensao", "valor")
        .groupBy("dimensao", "valor")
        .agg(*(F.sum(name).alias(name) for name in periods))
    )
    growth = F.col("durante") - F.col("antes")
    non_null_sums = {
        f"all_{name}": sum_where(F.isnotnull("valor"), name) for name in periods
    }
    totals = counts.groupBy("dimensao").agg(
        *alias_columns(non_null_sums), F.sum(growth).alias("all_growth")
    )
    shares = {f"pct_{name}": or_zero(percent(name, f"all_{name}")) for name in periods}
    shares |= {
        "ganho_pp": shares["pct_durante"] - shares["pct_antes"],
        "explicado_pct": percent(growth, "all_growth"),
    }
    non_null_counts = counts.filter("valor IS NOT NULL")
    return non_null_counts.join(F.broadcast(totals), "dimensao").select(
        *counts.columns, *alias_columns(shares)
    )


def volume_jump_attribution(
    spark: SparkSession, data_dir: str, month: date = JUMP_MONTH
) -> DataFrame:
    """Break down the jump in ``month`` by product, category, team, status and origin.

    Returns one row per dimension and value, with its incident count and share in the previous three months, the
    month itself and the next three. ``ganho_pp`` is the share gained in percentage points. ``explicado_pct`` is its
    contribution to the difference between the month and the previous three; counts are not normalized by period length.
    """
    return compute_jump_attribution(read_silver(spark, data_dir), month)


def _dominant_profile(incidents: DataFrame) -> Column:
    """Return the most frequent null-free profile as a struct, with its ``count`` and the ``total`` of all incidents."""
    is_complete = reduce(and_, map(F.isnotnull, PROFILE_COLUMNS))
    dominant = F.min_by(
        F.struct(*PROFILE_COLUMNS, "count"),
        F.when(is_complete, F.struct(F.negative("count"), *PROFILE_COLUMNS)),
    )
    return checkpoint(
        incidents.groupBy(PROFILE_COLUMNS)
        .count()
        .agg(dominant.withField("total", F.sum("count")))
    ).scalar()


def build_jump_profile(silver: DataFrame, month: date) -> DataFrame:
    """Build ``volume_jump_profile`` from a silver DataFrame."""
    is_before, is_during, _ = _jump_period_filters(month).values()
    dominant = _dominant_profile(silver.filter(is_during))
    profile = F.col("profile")
    matches_profile = reduce(
        and_, (F.col(name) == profile[name] for name in PROFILE_COLUMNS)
    )
    counts = {
        "no_perfil": F.count_if(is_during & matches_profile),
        "antes": F.count_if(is_before),
        "durante": F.count_if(is_during),
    }
    title_counts = (
        silver.filter(F.isnotnull("descricao_resumida") & (is_before | is_during))
        .withColumn("profile", dominant)
        .groupBy(F.col("descricao_resumida").alias("descricao"))
        .agg(*alias_columns(counts))
        .filter("no_perfil > 0")
    )
    profile_fields = {name: profile[name] for name in PROFILE_COLUMNS}
    profile_fields |= {
        "perfil_n": profile["count"],
        "perfil_pct": percent(profile["count"], profile["total"]),
    }
    top_titles = top(title_counts, TOP_N_TITLES, [F.desc("no_perfil"), "descricao"])
    return top_titles.withColumn("profile", dominant).select(
        "descricao", "posicao", *counts, *alias_columns(profile_fields)
    )


def volume_jump_profile(
    spark: SparkSession, data_dir: str, month: date = JUMP_MONTH
) -> DataFrame:
    """Identify the incident profile that dominates the jump in ``month``, and check whether its alerts are new.

    The profile is the month's most frequent combination of product, team, category, status and origin. Returns one
    row for each of its top ten titles, with incident counts before and during the month. A title that was
    previously rare suggests a monitoring change rather than a failing system.
    """
    return build_jump_profile(read_silver(spark, data_dir), month)
