"""Idempotent merge strategies for stored tables. Replayed or stale batches cause no writes."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from vigia.operators.ranking import get_latest_records
from vigia.session import checkpoint
from vigia.sources.changes import (
    MergeOnReadTable,
    build_ticket_range_filter,
    build_range_filter,
)

# Takes a target table and new input rows, and returns the rows to upsert into that table.
MergeFunction = Callable[[MergeOnReadTable, DataFrame], DataFrame]


def append_if_any(table: MergeOnReadTable, rows: DataFrame) -> None:
    """Append ``rows`` unless empty. The first batch is always written, to initialise the table schema."""
    if not table.last_batch() or not (rows := checkpoint(rows)).isEmpty():
        table.append(rows)


def get_newer_versions(table: MergeOnReadTable, versions: DataFrame) -> DataFrame:
    """Return the latest version per ``numero`` by ``seq``, unless the table already has it or a newer one."""
    if not table.last_batch():
        return get_latest_records(versions, "numero")
    stored = table.read(build_ticket_range_filter(versions)).selectExpr(
        "numero", "seq AS stored_seq"
    )
    joined = get_latest_records(versions, "numero").join(stored, "numero", "left")
    return joined.filter("stored_seq IS NULL OR seq > stored_seq").select(
        versions.columns
    )


def upsert_newest(table: MergeOnReadTable, versions: DataFrame) -> None:
    """Upsert ``versions``, keeping the one with the highest ``seq`` per ``numero``."""
    append_if_any(table, get_newer_versions(table, versions))


def get_new_rows(table: MergeOnReadTable, rows: DataFrame) -> DataFrame:
    """Return the distinct ``rows`` whose key is not in the table yet. Rows sharing a key must be exact duplicates."""
    if not table.last_batch():
        return rows.distinct()
    key_filter = (
        build_ticket_range_filter(rows)
        if "numero" in table.key
        else build_range_filter(rows, table.key[0])
    )
    return (
        rows.distinct()
        .join(table.read(key_filter), list(table.key), "left_anti")
        .select(rows.columns)
    )


def merge_exactly_once(
    rows: DataFrame,
    seen: MergeOnReadTable,
    target: MergeOnReadTable,
    merge_fn: MergeFunction,
) -> None:
    """Merge each distinct row into ``target`` exactly once, even if it appears in multiple batches.

    New rows are first appended to ``seen``. The resulting batch in ``target`` uses the same batch ID, which records
    how much of ``seen`` has been merged, so a failure between the two writes loses no data.
    """
    append_if_any(seen, get_new_rows(seen, rows))
    if (last_merged_batch := target.last_batch()) < seen.last_batch():
        target.append(
            merge_fn(target, seen.changed_since(last_merged_batch)), seen.last_batch()
        )
    seen.tidy()
    target.tidy()
