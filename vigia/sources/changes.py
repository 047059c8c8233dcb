"""Merge-on-read tables: a base table plus incremental batches of upserts and deletes.

Appending a batch writes only that batch's rows. The base table is rewritten once the changes reach half its row
count, which limits write amplification even when batches are small.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigia.sources.store import Store

# Batch count that triggers compaction: into the base table if the changes are large enough, otherwise into one batch.
BATCHES_TO_MERGE = 8

_MAX_RANGES = 32


def build_range_filter(
    df: DataFrame, column: str, bucket: Column | None = None
) -> Column:
    """Build a range predicate that covers all values of ``column`` in ``df`` and can be pushed down to Parquet.

    Uses one range per ``bucket`` when there are few buckets, so that a single old ticket in a batch of recent ones
    does not widen the scan to the full history.
    """
    bounds = [F.min(column).cast("string"), F.max(column).cast("string")]
    dtype = df.schema[column].dataType
    ranges = (
        [] if bucket is None else df.groupBy(bucket).agg(*bounds).head(_MAX_RANGES + 1)
    )
    if not 0 < len(ranges) <= _MAX_RANGES:
        ranges = df.agg(*bounds).collect()
    return reduce(
        or_,
        (
            F.col(column).between(F.lit(low).cast(dtype), F.lit(high).cast(dtype))
            for *_, low, high in ranges
        ),
    )


def build_ticket_range_filter(df: DataFrame) -> Column:
    """Build a range predicate on ticket numbers, bucketed by prefix.

    Ticket numbers are sequential and most updates affect recent tickets, so a batch spans few ranges.
    """
    return build_range_filter(df, "numero", F.expr("left(numero, length(numero) - 6)"))


@dataclass(frozen=True)
class MergeOnReadTable:
    """A base table ``name`` and its numbered change batches ``<name>_alteracoes/lote=N``, all plain Parquet.

    Rows in a batch replace all earlier rows with the same ``key``. Rows matching the ``removal`` condition are
    tombstones, which delete the earlier rows instead.
    """

    store: Store
    name: str
    key: Sequence[str]
    removal: str = "false"

    def _batch(self, batch_id: int) -> str:
        return f"{self.name}_alteracoes/lote={batch_id}"

    def _batches(self) -> list[int]:
        return sorted(
            int(name.partition("=")[2])
            for name in self.store.folder.names(f"{self.name}_alteracoes")
        )

    def _merged_up_to(self) -> int:
        return self.store.notes(self.name).get("lote", 0)

    def last_batch(self) -> int:
        """Return the latest batch ID, or 0 if nothing has been written."""
        return max([self._merged_up_to(), *self._batches()])

    def _newest_of(self, batch_ids: list[int], predicate: Column | str) -> DataFrame:
        schema = self.store.schema(self.name)
        paths = [self.store.path(self._batch(batch_id)) for batch_id in batch_ids]
        columns = schema.fieldNames()
        reader = self.store.spark.read.option("basePath", paths[0].rpartition("/")[0])
        df = reader.schema(schema.add("lote", "long")).parquet(*paths).filter(predicate)
        if len(batch_ids) > 1:
            recency_rank = F.rank().over(
                Window.partitionBy(*self.key).orderBy(F.desc("lote"))
            )
            df = df.withColumn("age", recency_rank).filter("age = 1")
        return df.select(columns)

    def changed_since(
        self, since_id: int, predicate: Column | str = "true"
    ) -> DataFrame:
        """Return the latest rows for keys that changed after batch ``since_id`` and match ``predicate``.

        Tombstones are included. Incremental consumers must catch up before ``tidy`` compacts the table.
        """
        merged_id = self._merged_up_to()
        base = self.store.read(self.name).filter(predicate)
        if not (
            newer_ids := [
                batch_id
                for batch_id in self._batches()
                if batch_id > max(since_id, merged_id)
            ]
        ):
            return base if since_id < merged_id else base.limit(0)
        changes = self._newest_of(newer_ids, predicate)
        return (
            changes.unionByName(base.join(changes, list(self.key), "left_anti"))
            if since_id < merged_id
            else changes
        )

    def read(self, predicate: Column | str = "true") -> DataFrame:
        """Read the current snapshot. ``predicate`` is pushed down to the scans and may only reference key columns."""
        return self.changed_since(0, predicate).filter(f"NOT ({self.removal})")

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append a batch atomically. The first batch becomes the base table."""
        last_id = self.last_batch()
        if last_id:
            self.store.save(self._batch(batch_id or last_id + 1), df)
        else:
            self.store.save(self.name, df, lote=batch_id or 1)

    def tidy(self) -> None:
        """Compact the batches once there are at least ``BATCHES_TO_MERGE``. The table's contents are unchanged."""
        batch_ids = self._batches()
        if len(batch_ids) < BATCHES_TO_MERGE:
            return
        changes = self.changed_since(self._merged_up_to())
        if 2 * changes.count() >= self.store.read(self.name).count():
            self.store.save(
                self.name, self.read().orderBy(*self.key), lote=batch_ids[-1]
            )
        else:
            self.store.save(self._batch(batch_ids.pop()), changes.orderBy(*self.key))
        for batch_id in batch_ids:
            self.store.retire(self._batch(batch_id))
