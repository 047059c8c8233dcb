"""Incrementally update the stored incidents and the gold team table from the change feed."""

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.functions.calendar import on_days
from vigia.operators.ranking import get_latest_records
from vigia.session import materialize, run_concurrently, create_small_dataframe
from vigia.sources.changes import MergeOnReadTable, build_ticket_range_filter
from vigia.sources.store import Store
from vigia.sources.tables import INCIDENT_FIELDS, read_incidents, read_table
from vigia.warehouse.gold import kpi_by_team
from vigia.warehouse.silver import to_silver

log = logging.getLogger(__name__)


def get_pending_changes(table: MergeOnReadTable, feed: DataFrame) -> DataFrame:
    """Return the latest feed records not yet applied to ``table``, with the previous opening time and ``acao``."""
    existing = table.read(build_ticket_range_filter(feed))
    previous = existing.selectExpr(
        "numero", "dt_carga AS carga_anterior", "aberto AS aberto_anterior"
    )
    action = F.when(F.isnull("carga_anterior"), "inserido").otherwise("atualizado")
    return materialize(
        get_latest_records(feed, "numero")
        .join(previous, "numero", "left")
        .filter("carga_anterior IS NULL OR atualizado_em > carga_anterior")
        .select(
            *INCIDENT_FIELDS,
            F.col("atualizado_em").alias("dt_carga"),
            "aberto_anterior",
            action.alias("acao")
        )
    )


def apply_changes(table: MergeOnReadTable, changes: DataFrame) -> None:
    if not changes.isEmpty():
        table.append(changes.drop("acao"))


def _get_or_create_incident_table(
    store: Store, full_export: DataFrame
) -> MergeOnReadTable:
    """Return the incident table, initialising it from the full export on first use."""
    table = MergeOnReadTable(store, "incidentes_atuais", ["numero"])
    if not table.last_batch():
        table.append(
            full_export.withColumn("aberto_anterior", F.lit(None).cast("timestamp_ntz"))
        )
    return table


def incident_feed_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the change feed into the stored incidents, keeping them current without a full export.

    Only a ticket's latest version is applied, and only if it changed after the stored row was loaded, so
    late-arriving and duplicate records are safe. Returns the ``incidentes_atuais`` table with ``acao``, which
    indicates whether this merge inserted, updated or left each row unchanged.
    """
    table = _get_or_create_incident_table(
        Store(spark, out_dir), read_incidents(spark, data_dir)
    )
    table.tidy()
    existing = table.read()
    changes = get_pending_changes(table, read_table(spark, data_dir, "incident_feed"))
    _, action_rows, existing_count = run_concurrently(
        spark,
        [
            lambda: apply_changes(table, changes),
            changes.groupBy("acao").count().collect,
            existing.count,
        ],
    )
    action_counts = {"inserido": 0, "atualizado": 0} | dict(action_rows)
    log.info(
        "Feed merged: %s",
        action_counts | {"mantido": existing_count - action_counts["atualizado"]},
    )
    unchanged = existing.join(changes, "numero", "left_anti").withColumn(
        "acao", F.lit("mantido")
    )
    return unchanged.union(changes).drop("aberto_anterior")


def get_affected_days(changes: DataFrame) -> list[date]:
    """Collect the distinct old and new opening dates in ``changes``. The result size is bounded by the date range."""
    days = F.explode(F.array(F.to_date("aberto"), F.to_date("aberto_anterior")))
    return [row[0] for row in changes.select(days).dropna().distinct().collect()]


def _recompute_gold_days(incidents: DataFrame, days: Collection[date]) -> DataFrame:
    """Recompute the gold rows for ``days``, emitting a tombstone row of nulls for each day with no rows left."""
    team_kpis = kpi_by_team(to_silver(incidents.filter(on_days("aberto", days))))
    calendar = create_small_dataframe(
        incidents.sparkSession, [(day,) for day in days], "data_referencia date"
    )
    return calendar.join(team_kpis, "data_referencia", "left").select(team_kpis.columns)


def refresh_gold(store: Store, full_export: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert ``feed`` into the stored incidents and recompute gold for the affected days only.

    Each gold batch takes the number of the incident batch it was computed from. If a refresh fails between the two
    writes, the rerun finds no pending changes but can still determine which days to recompute.
    """
    incidents = _get_or_create_incident_table(store, full_export)
    gold = MergeOnReadTable(
        store,
        "kpi_por_equipe_atual",
        ["data_referencia"],
        removal="total_incidentes IS NULL",
    )

    def initialise_gold() -> None:
        if not gold.last_batch():
            gold.append(
                kpi_by_team(to_silver(incidents.read())), incidents.last_batch()
            )

    changes, _ = run_concurrently(
        store.spark, [lambda: get_pending_changes(incidents, feed), initialise_gold]
    )
    apply_changes(incidents, changes)
    if gold.last_batch() < incidents.last_batch():
        days = get_affected_days(incidents.changed_since(gold.last_batch()))
        gold.append(
            _recompute_gold_days(incidents.read(), days), incidents.last_batch()
        )
    incidents.tidy()
    gold.tidy()
    return gold.read()


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the gold team table from the change feed, recomputing only the days that changed.

    Returns the whole table, which equals a full rebuild from the merged incidents. An incident that moved to
    another team or day is removed from its previous aggregate, and rows with no incidents left are deleted.
    """
    feed = read_table(spark, data_dir, "incident_feed")
    return refresh_gold(
        Store(spark, out_dir).child("gold_incremental"),
        read_incidents(spark, data_dir),
        feed,
    )
