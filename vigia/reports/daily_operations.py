"""Daily operations reports: key metrics, top products, and hourly and daily backlog."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigia.domain import SHORT_PRIORITIES
from vigia.functions.calendar import (
    hours_of_day,
    interval,
    shift_code,
    shift_codes,
    shift_name,
)
from vigia.functions.expressions import (
    alias_columns,
    explode_records,
    percent,
    percent_above,
    sum_where,
    traffic_light,
)
from vigia.functions.incident import is_self_closed, opening_day
from vigia.operators.grids import fill_missing_cells, fill_missing_days
from vigia.operators.ranking import preceding_rows_window, cumulative_window
from vigia.reports.base import read_base, with_short_priority
from vigia.reports.slicers import with_slicers
from vigia.sources.logs import read_forecasts, read_risk_scores
from vigia.sources.tables import read_incidents
from vigia.warehouse.silver import read_silver

# Risk score thresholds above which an incident counts as a near violation or as critical.
NEAR_VIOLATION = 0.75
CRITICAL_RISK = 0.9


def get_next_day_forecasts(forecasts_df: DataFrame) -> DataFrame:
    """Return ``data`` and ``previsto`` for the one-day-ahead total volume forecasts."""
    return forecasts_df.filter("tipo = 'total' AND horizonte = 'D+1'").selectExpr(
        "data_alvo AS data", "previsto"
    )


def compute_daily_counts(
    incidents_df: DataFrame, scores_df: DataFrame, **conditions: Column
) -> DataFrame:
    """Compute the dashboard card counts per opening day, plus a count for each of the extra ``conditions``.

    Before the join, incidents are projected to their key, day and flags, and low risk scores are filtered out.
    """
    flags = {
        "criticos": F.col("prio").isin("P1", "P2"),
        "automaticos": is_self_closed(),
    } | conditions
    opened_df = with_short_priority(incidents_df.filter("aberto IS NOT NULL")).select(
        "numero", opening_day(), *alias_columns(flags)
    )
    score = F.col("probabilidade")
    aggs = {
        "abertos": F.count("*"),
        **{name: F.count_if(name) for name in flags},
        "humanos": F.count_if(~F.col("automaticos")),
        "quase_violacoes": F.count(score),
        "risco_critico": F.count_if(score > CRITICAL_RISK),
    }
    return (
        opened_df.join(scores_df.filter(score > NEAR_VIOLATION), "numero", "left")
        .groupBy("data")
        .agg(*alias_columns(aggs))
    )


def with_comparisons(counts_df: DataFrame, forecasts_df: DataFrame) -> DataFrame:
    """Compare the output of ``compute_daily_counts`` with the next-day forecast and the mean of all earlier days."""
    comparisons = {
        "vs_previsto_pct": percent_above("abertos", "previsto"),
        "media_historica": F.avg("abertos").over(preceding_rows_window([], "data")),
    }
    return counts_df.join(
        get_next_day_forecasts(forecasts_df), "data", "left"
    ).withColumns(comparisons)


@with_slicers
def operations_day_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's key metrics, to help spot unusual days.

    One row per day with opened incidents, counting all incidents, P1 and P2 incidents, automatically and manually
    handled ones, and those scored above 75% and 90% risk. Volume is compared with the next-day forecast and
    the mean of all earlier days.
    """
    scores_df = read_risk_scores(spark, data_dir)
    forecasts_df = read_forecasts(spark, data_dir)
    return with_comparisons(
        compute_daily_counts(read_incidents(spark, data_dir), scores_df), forecasts_df
    )


def compute_daily_pareto(silver: DataFrame) -> DataFrame:
    """Compute the daily Pareto ranking of products. Windows run over aggregated counts, not individual incidents."""
    day_window = Window.partitionBy("data")
    running_window = cumulative_window(["data"], F.desc("incidentes"), "produto")
    count = F.col("incidentes")
    running_total = F.sum(count).over(running_window)
    total = F.sum(count).over(day_window)
    max_count = F.max(count).over(day_window)
    by_day_and_product = silver.filter("aberto IS NOT NULL").groupBy(
        opening_day(), "produto"
    )
    return by_day_and_product.agg(F.count("*").alias("incidentes")).withColumns(
        {
            "posicao": F.row_number().over(running_window),
            "acumulado_pct": percent(running_total, total),
            "no_top_80": 100 * (running_total - count) < 80 * total,
            "nivel": traffic_light(3 * count, max_count, 2 * max_count),
        }
    )


@with_slicers
def product_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the products that account for 80% of each day's incidents.

    One row per day and product, ranked by volume, with the cumulative share. ``no_top_80`` flags the products needed
    to reach 80%. ``nivel`` is yellow from a third of the day's maximum count and red from two thirds.
    """
    return compute_daily_pareto(read_silver(spark, data_dir))


def _is_hourly_spike() -> Column:
    """Flag hours more than two sample standard deviations above the daily mean.

    Uses exact integer arithmetic so that rounding cannot flag an hour exactly at the threshold.
    """
    day_window = Window.partitionBy("data")
    count = F.col("abertos").cast("decimal(12)")
    total = F.sum("abertos").over(day_window).cast("decimal(13)")
    # The deviation from the mean is scaled by 24, and the sample variance by 24 * 23.
    scaled_dev = 24 * count - total
    scaled_var = 24 * F.sum(count * count).over(day_window) - total * total
    return (scaled_dev > 0) & (23 * scaled_dev * scaled_dev > 4 * 24 * scaled_var)


def compute_hourly_flow(silver: DataFrame) -> DataFrame:
    """Compute the hourly backlog, counting openings and resolutions in one pass as two events per incident."""
    same_day_hour = F.when(
        F.to_date("resolvido") == F.to_date("aberto"), F.hour("resolvido")
    )
    events = explode_records(
        [
            {"hora": F.hour("aberto"), "is_opening": F.lit(True)},
            {"hora": same_day_hour, "is_opening": F.lit(False)},
        ]
    )
    hourly_df = (
        silver.filter("aberto IS NOT NULL")
        .select(opening_day(), events)
        .filter("hora IS NOT NULL")
        .groupBy("data", "hora")
        .agg(
            F.count_if("is_opening").alias("abertos"),
            F.count_if(~F.col("is_opening")).alias("resolvidos"),
        )
    )
    backlog = F.sum(F.col("abertos") - F.col("resolvidos")).over(
        cumulative_window(["data"], "hora")
    )
    is_peak = (
        F.row_number().over(cumulative_window(["data"], F.desc("fila"), "hora")) == 1
    )
    return (
        fill_missing_cells(hourly_df, ["data"], "hora", hours_of_day())
        .withColumn("fila", backlog)
        .withColumns(
            {"pico": is_peak & (F.col("fila") > 0), "anomalia": _is_hourly_spike()}
        )
    )


@with_slicers
def hourly_flow_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each day's backlog by hour, to show when the team fell behind.

    24 rows per day with opened incidents. ``fila`` is the number of that day's incidents not yet resolved, and
    ``pico`` flags the first hour at which it peaked. ``anomalia`` flags hours whose opened count is more than two
    standard deviations above the day's mean.
    """
    return compute_hourly_flow(read_silver(spark, data_dir))


def compute_daily_backlog(base_df: DataFrame) -> DataFrame:
    """Compute the daily backlog from three dated events per incident, avoiding a row for each day it was open."""
    resolved_date = F.when(
        F.isnotnull("resolvido"), F.to_date(F.greatest("aberto", "resolvido"))
    )
    due_date = F.to_date(F.col("aberto") + interval(hours=F.col("limite_h")))
    is_overdue = F.coalesce(due_date < resolved_date, due_date.isNotNull())
    events = explode_records(
        [
            {
                "data": F.to_date("aberto"),
                "event": F.lit("opened"),
                "overdue": F.lit(0),
            },
            {
                "data": F.when(is_overdue, due_date),
                "event": F.lit("due"),
                "overdue": F.lit(1),
            },
            {
                "data": resolved_date,
                "event": F.lit("done"),
                "overdue": -is_overdue.cast("int"),
            },
        ]
    )
    daily_df = (
        base_df.filter("aberto IS NOT NULL")
        .select(events)
        .filter(F.col("data") <= base_df.agg(F.to_date(F.max("aberto"))).scalar())
        .groupBy("data")
        .agg(
            F.count_if(F.col("event") == "opened").alias("abertos"),
            F.count_if(F.col("event") == "done").alias("resolvidos"),
            F.sum("overdue").alias("overdue"),
        )
    )
    running_window = cumulative_window([], "data")
    return fill_missing_days(daily_df).select(
        "data",
        "abertos",
        "resolvidos",
        F.sum(F.col("abertos") - F.col("resolvidos"))
        .over(running_window)
        .alias("em_aberto"),
        F.sum("overdue").over(running_window).alias("vencidos"),
    )


@with_slicers
def open_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the daily backlog, to show whether it is growing and how much of it is overdue.

    One row per day from the first to the last opening date, counting incidents opened, resolved, still open
    at the end of the day (``em_aberto``), and open past their deadline (``vencidos``). A resolution
    dated before its opening counts on the opening day.
    """
    return compute_daily_backlog(read_base(spark, data_dir))


def count_priorities_by_shift(incidents_df: DataFrame) -> DataFrame:
    """Pivot priority counts by day and shift, pre-aggregating so each raw priority is parsed once per shift."""
    prio = F.col("prio")
    aggs = {
        priority.lower(): sum_where(prio == priority, "count")
        for priority in SHORT_PRIORITIES
    }
    aggs["outras"] = sum_where(~prio.isin(*SHORT_PRIORITIES), "count")
    shift_keys = [opening_day(), shift_code("aberto").alias("ordem")]
    raw_counts_df = (
        incidents_df.filter("aberto IS NOT NULL")
        .groupBy(*shift_keys, "prioridade")
        .count()
    )
    counts_df = (
        with_short_priority(raw_counts_df)
        .repartition("data")
        .groupBy("data", "ordem")
        .agg(*alias_columns(aggs))
    )
    matrix_df = fill_missing_cells(counts_df, ["data"], "ordem", shift_codes())
    return matrix_df.select("data", shift_name("ordem").alias("turno"), "ordem", *aggs)


@with_slicers
def shift_priority_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's incidents by shift and priority, to show when urgent work arrives.

    Four rows per day with opened incidents, including empty shifts, with one column per priority and ``outras`` for
    incidents whose priority cannot be parsed.
    """
    return count_priorities_by_shift(read_incidents(spark, data_dir))
