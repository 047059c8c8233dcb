"""Per-asset incident timelines: recurrences, repeats and incident storms.

Incidents can be heavily skewed towards one asset, so no window runs over an asset's raw rows.
Opening times are first aggregated into time slots, whose number per asset is bounded by the date range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigia.domain import RECURRENCE_HOURS, REPEAT_HOURS, STORM_GAP_MINUTES
from vigia.functions.calendar import interval, time_slot
from vigia.functions.incident import ITEM_PLACEHOLDERS, is_not_placeholder, opening_day
from vigia.operators.ranking import preceding_rows_window, cumulative_window
from vigia.session import checkpoint

# Width of the time slot within which one task sorts an asset's distinct opening times.
_SORTED_MINUTES = 5


def with_item(incidents: DataFrame) -> DataFrame:
    """Filter to incidents with an opening time and a valid asset, adding the trimmed asset name as ``item``."""
    trimmed = incidents.filter("aberto IS NOT NULL").withColumn(
        "item", F.trim("item_configuracao")
    )
    return trimmed.filter(is_not_placeholder("item", ITEM_PLACEHOLDERS))


def with_next_opening(incidents: DataFrame) -> DataFrame:
    """Add ``proximo``, the opening time of the item's next incident, ordered by ``aberto`` and then ``numero``.

    When incidents share a timestamp, all but the last get that same timestamp. Only the last needs a lookup,
    which joins on the ticket number, so even a burst at a single timestamp is distributed across all tasks.
    """
    distinct_openings = checkpoint(
        incidents.groupBy("item", "aberto")
        .agg(F.max("numero").alias("_last"))
        .withColumn("_slot", time_slot("aberto", _SORTED_MINUTES))
    )
    # Add the next non-empty slot's first opening to each slot, so slots can be sorted independently.
    boundary_rows = (
        distinct_openings.groupBy("item", "_slot")
        .agg(F.min("aberto").alias("aberto"))
        .withColumn(
            "aberto", F.lead("aberto").over(Window.partitionBy("item").orderBy("_slot"))
        )
        .filter("aberto IS NOT NULL")
    )
    successors = (
        distinct_openings.unionByName(boundary_rows, allowMissingColumns=True)
        .withColumn(
            "_later",
            F.lead("aberto").over(
                Window.partitionBy("item", "_slot").orderBy("aberto")
            ),
        )
        .filter("_last IS NOT NULL")
        .selectExpr("_last AS numero", "true AS _is_last", "_later")
    )
    next_opening = F.when(F.col("_is_last"), F.col("_later")).otherwise(F.col("aberto"))
    return incidents.join(successors, "numero", "left").select(
        *incidents.columns, next_opening.alias("proximo")
    )


def with_recurrence_flag(incidents: DataFrame) -> DataFrame:
    """Add ``recaida``, true if the item's next incident opened within a day after this one was resolved."""
    resolved_at = F.col("resolvido")
    has_recurrence = F.col("proximo").between(
        resolved_at, resolved_at + interval(hours=RECURRENCE_HOURS)
    )
    return with_next_opening(incidents).withColumn(
        "recaida", has_recurrence.eqNullSafe(True)
    )


def count_daily_repeats(
    incidents: DataFrame, by: Sequence[str], extras: Sequence[Column] = ()
) -> DataFrame:
    """Compute the count ``incidentes``, the aggregates in ``extras`` and the flag ``inedito`` per group and day.

    An incident is a repeat if the group's previous one opened at most a week earlier. Every incident after
    the first of the day is therefore a repeat; ``inedito`` is true if that first one is not.
    """
    repeat_cutoff = F.lag("_latest").over(
        Window.partitionBy(*by).orderBy("data")
    ) + interval(hours=REPEAT_HOURS)
    time_bounds = [F.min("aberto").alias("_earliest"), F.max("aberto").alias("_latest")]
    return (
        incidents.groupBy(*by, opening_day())
        .agg(F.count("*").alias("incidentes"), *time_bounds, *extras)
        .withColumn(
            "inedito", F.coalesce(F.col("_earliest") > repeat_cutoff, F.lit(True))
        )
        .drop("_earliest", "_latest")
    )


def build_storm_intervals(openings: DataFrame) -> DataFrame:
    """Aggregate openings into one interval per item and time slot. A slot is too short to span two storms."""
    return (
        openings.groupBy("item", time_slot("aberto", STORM_GAP_MINUTES).alias("_slot"))
        .agg(
            F.min("aberto").alias("inicio"),
            F.max("aberto").alias("fim"),
            F.count("*").alias("aberturas"),
        )
        .drop("_slot")
    )


def with_storm_start(intervals: DataFrame) -> DataFrame:
    """Add ``inicia``, true if an interval starts more than the storm gap after all the item's earlier ones ended."""
    gap_cutoff = F.max("fim").over(
        preceding_rows_window(["item"], "inicio")
    ) + interval(minutes=STORM_GAP_MINUTES)
    return intervals.withColumn(
        "inicia", F.coalesce(F.col("inicio") > gap_cutoff, F.lit(True))
    )


def merge_storms(intervals: DataFrame) -> DataFrame:
    """Sessionize each item's intervals, merging those that overlap or are at most the storm gap apart."""
    return (
        with_storm_start(intervals)
        .withColumn(
            "_storm",
            F.count_if("inicia").over(
                cumulative_window(["item"], "inicio", F.desc("inicia"))
            ),
        )
        .groupBy("item", "_storm")
        .agg(
            F.min("inicio").alias("inicio"),
            F.max("fim").alias("fim"),
            F.sum("aberturas").alias("aberturas"),
        )
        .drop("_storm")
    )
