"""Read the ticket change feed as a stream.

Changes can arrive days late or more than once, and none may be lost. A watermark would drop late changes,
and without one Spark's state store would grow unbounded. The jobs therefore keep their state in tables:
each batch reads only the relevant key ranges and writes only the rows it changes.
"""

import uuid
from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vigia.sources.files import Folder
from vigia.sources.store import Store
from vigia.sources.tables import SCHEMAS, to_ddl, read_table, table_path

# Applies one batch of changes to the tables in a store. Must be idempotent.
BatchHandler = Callable[[DataFrame, Store], None]

# Split a backlog into roughly this many batches, so that an interruption does not lose all progress.
CATCH_UP_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000


def start_feed_stream(
    landing_dir: str,
    store: Store,
    handler: BatchHandler,
    files_per_batch: int = MAX_FILES_PER_BATCH,
    every: str | None = None,
) -> StreamingQuery:
    """Process the Parquet files in ``landing_dir`` in micro-batches, resuming from the checkpoint in ``store``.

    The stream stops once it has caught up, or keeps polling given an interval such as ``every="5 minutes"``. Each
    landing directory has its own checkpoint, so a new one is read from the start; replayed changes have no effect.
    """
    reader = store.spark.readStream.schema(to_ddl(SCHEMAS["incident_feed"])).option(
        "maxFilesPerTrigger", files_per_batch
    )
    writer = reader.parquet(landing_dir).writeStream.foreachBatch(
        lambda changes, _: handler(changes, store)
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    checkpoint_dir = store.path(
        f"progresso/{uuid.uuid5(uuid.NAMESPACE_URL, landing_dir)}"
    )
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def _files_per_batch(num_files: int) -> int:
    return min(ceil(num_files / CATCH_UP_BATCHES), MAX_FILES_PER_BATCH)


def _prepare_landing_dir(
    spark: SparkSession, data_dir: str, store: Store
) -> tuple[str, int]:
    """Return the directory to stream the feed from and the number of files per batch.

    A directory is streamed in place. A single file is split first, because batches consume whole files.
    """
    path = table_path(data_dir, "incident_feed")
    feed = read_table(spark, data_dir, "incident_feed")
    if not (source := Folder(spark, path)).is_file():
        return path, _files_per_batch(len(feed.inputFiles()))
    if not store.exists(staging_table := f"entregas/{source.fingerprint()}"):
        num_partitions = max(CATCH_UP_BATCHES, feed.select().rdd.getNumPartitions())
        store.save(
            staging_table, feed.repartitionByRange(num_partitions, "extraido_em", "seq")
        )
    return store.path(staging_table), _files_per_batch(
        len(store.read(staging_table).inputFiles())
    )


def catch_up(
    spark: SparkSession, data_dir: str, store: Store, handler: BatchHandler
) -> None:
    """Stream all feed data not yet processed for ``store``, blocking until done."""
    landing_dir, files_per_batch = _prepare_landing_dir(spark, data_dir, store)
    if files_per_batch:
        start_feed_stream(
            landing_dir, store, handler, files_per_batch
        ).awaitTermination()
    else:
        # No files have arrived yet. Apply an empty batch to initialise the table schemas.
        handler(read_table(spark, data_dir, "incident_feed"), store)
