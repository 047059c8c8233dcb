"""Maintain the current state and version history of every ticket."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.functions.calendar import seconds_between
from vigia.sources.changes import MergeOnReadTable
from vigia.sources.store import Store
from vigia.streaming.feed import catch_up
from vigia.streaming.merges import append_if_any, get_new_rows, upsert_newest
from vigia.warehouse.silver import to_silver

LATE_AFTER_SECONDS = 3600


def current_tickets_table(store: Store) -> MergeOnReadTable:
    return MergeOnReadTable(store, "silver", ["numero"])


def history_table(store: Store) -> MergeOnReadTable:
    return MergeOnReadTable(store, "historico", ["seq"])


def update_silver(changes: DataFrame, store: Store) -> None:
    """Upsert one batch of changes into the ``silver`` table."""
    upsert_newest(current_tickets_table(store), to_silver(changes, "seq"))
    current_tickets_table(store).tidy()


def stream_silver_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the ticket change feed into a silver table with one cleaned row per incident.

    Returns each ticket's latest version with its ``seq`` and the silver columns, including open tickets.
    An older version that arrives late never replaces a newer one.
    """
    store = Store(spark, out_dir).child("fluxo_silver")
    catch_up(spark, data_dir, store, update_silver)
    return current_tickets_table(store).read()


def update_history(changes: DataFrame, store: Store) -> None:
    """Append the new versions in one batch to the ``historico`` table."""
    delay = F.floor(seconds_between("atualizado_em", "extraido_em"))
    versions = changes.withColumns(
        {"atraso_s": delay, "atrasado": delay > LATE_AFTER_SECONDS}
    )
    append_if_any(history_table(store), get_new_rows(history_table(store), versions))
    history_table(store).tidy()


def stream_feed_dedup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the at-least-once feed into a history table that holds every version exactly once.

    Returns one row per change (``seq``), no matter how late a duplicate arrives. ``atraso_s`` is the delay in
    seconds between the change and its delivery, and ``atrasado`` flags delays of more than an hour.
    """
    store = Store(spark, out_dir).child("fluxo_historico")
    catch_up(spark, data_dir, store, update_history)
    return (
        history_table(store)
        .read()
        .select("seq", "numero", "status", "atualizado_em", "atraso_s", "atrasado")
    )
