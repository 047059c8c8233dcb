"""Spark session configuration and the shared directory for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor, as_completed, wait
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

T = TypeVar("T")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Ticket numbers share long prefixes and sort slowly, so prefer shuffled hash joins where partition sizes allow.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of each column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's recommended settings. Jobs also run on any other session."""
    builder = SparkSession.builder.appName("vigia").config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = Path(tempfile.mkdtemp(prefix="vigia-")).as_uri()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_work_dir(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_dir(spark)}/vigia-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, preserving partitioning and order."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the shared directory and read it back.

    Prefer this to ``checkpoint`` for wide rows and join inputs: it allows column pruning, and Spark
    chooses between a broadcast and a shuffle join based on the actual file sizes.
    """
    spark = df.sparkSession
    path = new_work_dir(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame (e.g. one row per trained model) via Arrow, so executors need no Python workers."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def ensure_parallelism(df: DataFrame, key: str = "numero") -> DataFrame:
    """Repartition a scan or checkpoint by ``key`` if its partition count would leave most cores idle.

    Use before expensive per-row work. Large tables already have enough partitions and are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if 2 * df.select().rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism, key)
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    On the first failure, cancel the remaining jobs and re-raise the exception.
    """
    sc = spark.sparkContext
    tag = f"vigia-{uuid.uuid4().hex}"

    def run_with_tag(action: Callable[[], T]) -> T:
        sc.addJobTag(tag)
        return action()

    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_with_tag), action)
            for action in actions
        ]
        for future in as_completed(futures):
            if error := future.exception():
                while wait(futures, timeout=0.05).not_done:
                    sc.cancelJobsWithTag(tag)
                raise error
    return [future.result() for future in futures]
