"""Streaming counts of opened incidents per shift, sliding one-hour window and alert storm.

Each job stores the openings it has counted in order to deduplicate later versions of a ticket, and merges only
new openings into its result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.domain import STORM_GAP_MINUTES
from vigia.functions.calendar import interval, shift_code, shift_name, shift_start
from vigia.functions.expressions import or_zero
from vigia.operators.timelines import merge_storms, build_storm_intervals, with_item
from vigia.session import checkpoint
from vigia.sources.changes import MergeOnReadTable
from vigia.sources.store import Store
from vigia.streaming.feed import catch_up
from vigia.streaming.merges import MergeFunction, merge_exactly_once

WINDOW = "60 minutes"
SLIDE = "15 minutes"


def counts(store: Store) -> MergeOnReadTable:
    return MergeOnReadTable(store, "contagens", ["inicio"])


def storms_table(store: Store) -> MergeOnReadTable:
    return MergeOnReadTable(
        store, "tempestades", ["fim", "item"], removal="aberturas = 0"
    )


def _merge_new_openings(
    openings: DataFrame, target: MergeOnReadTable, merge_fn: MergeFunction
) -> None:
    merge_exactly_once(
        openings,
        MergeOnReadTable(target.store, "aberturas", openings.columns),
        target,
        merge_fn,
    )


def _increment_counts(
    table: MergeOnReadTable, periods: DataFrame, count_col: str
) -> DataFrame:
    """Return the updated rows for the affected periods, incrementing ``count_col`` once per row of ``periods``."""
    increments = periods.groupBy(periods.columns).agg(F.count("*").alias(count_col))
    if not table.last_batch():
        return increments
    joined = increments.join(
        table.read().selectExpr("inicio", f"{count_col} AS stored"), "inicio", "left"
    )
    return joined.withColumn(count_col, F.col(count_col) + or_zero("stored")).drop(
        "stored"
    )


def _increment_shift_counts(table: MergeOnReadTable, openings: DataFrame) -> DataFrame:
    shifts = openings.select("inicio", shift_name(shift_code("inicio")).alias("turno"))
    return _increment_counts(table, shifts, "incidentes")


def update_shift_counts(changes: DataFrame, store: Store) -> None:
    """Apply one batch of changes to the counts per shift."""
    start = shift_start(F.to_date("aberto"), shift_code("aberto"))
    openings = changes.filter("aberto IS NOT NULL").select(
        "numero", start.alias("inicio")
    )
    _merge_new_openings(openings, counts(store), _increment_shift_counts)


def stream_shift_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the incidents opened in each six-hour shift as changes stream in.

    Returns one row per non-empty shift, keyed by its start (``inicio``). A ticket counts once per shift; if its
    opening time is corrected into another shift, it counts in both, so published counts never decrease.
    """
    store = Store(spark, out_dir).child("fluxo_turnos")
    catch_up(spark, data_dir, store, update_shift_counts)
    return counts(store).read()


def _increment_hourly_counts(table: MergeOnReadTable, openings: DataFrame) -> DataFrame:
    windows = openings.select(F.window("aberto", WINDOW, SLIDE)).selectExpr(
        "window.start AS inicio", "window.end AS fim"
    )
    return _increment_counts(table, windows, "aberturas")


def update_sliding_volume(changes: DataFrame, store: Store) -> None:
    """Apply one batch of changes to the sliding window counts."""
    openings = changes.filter("aberto IS NOT NULL").select("numero", "aberto")
    _merge_new_openings(openings, counts(store), _increment_hourly_counts)


def stream_sliding_volume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count openings in one-hour windows that slide every fifteen minutes, to detect surges early.

    Returns one row per non-empty window from ``inicio`` up to ``fim``, so each opening counts in four rows.
    Late changes update the windows they belong to.
    """
    store = Store(spark, out_dir).child("fluxo_ultima_hora")
    catch_up(spark, data_dir, store, update_sliding_volume)
    return counts(store).read()


def _merge_storms(table: MergeOnReadTable, openings: DataFrame) -> DataFrame:
    """Return the storms created or updated by ``openings``, plus a tombstone for each storm merged into another.

    Only stored storms on the same assets and within the inactivity gap of the openings' time range are considered.
    """
    if not table.last_batch():
        return merge_storms(build_storm_intervals(openings))
    intervals = checkpoint(build_storm_intervals(openings))
    gap = interval(minutes=STORM_GAP_MINUTES)
    bounds = intervals.groupBy("item").agg(
        (F.min("inicio") - gap).alias("since"), (F.max("fim") + gap).alias("until")
    )
    earliest = F.lit(bounds.agg(F.min("since").cast("string")).first()[0]).cast(
        "timestamp_ntz"
    )
    candidates = table.read(F.col("fim") >= earliest).join(bounds, "item")
    overlapping = checkpoint(
        candidates.filter("fim >= since AND inicio <= until").select(intervals.columns)
    )
    merged = checkpoint(merge_storms(intervals.union(overlapping)))
    tombstones = overlapping.join(merged, list(table.key), "left_anti").withColumn(
        "aberturas", F.lit(0)
    )
    return merged.join(overlapping, merged.columns, "left_anti").unionByName(tombstones)


def update_storms(changes: DataFrame, store: Store) -> None:
    """Apply one batch of changes to the storms table."""
    openings = with_item(changes).select("numero", "item", "aberto")
    _merge_new_openings(openings, storms_table(store), _merge_storms)


def stream_alert_storms(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionise each asset's openings into alert storms, so that a burst of alerts is handled as one failure.

    A storm ends after more than thirty minutes of inactivity. Returns one row per storm, including ongoing ones,
    with its first and last opening time and its opening count. A late opening may merge two stored storms.
    """
    store = Store(spark, out_dir).child("fluxo_tempestades")
    catch_up(spark, data_dir, store, update_storms)
    return storms_table(store).read()
