"""Prepare incidents for MLlib: train/test splits, class balancing and partitioning for iterative training."""

from math import ceil, log

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.functions.incident import (
    holdout,
    is_eligible,
    deterministic_random,
    random_bucket,
)
from vigia.operators.ranking import with_row_number
from vigia.session import checkpoint
from vigia.warehouse.silver import read_silver

IS_TRAINING = "conjunto = 'treino'"
IS_TEST = "conjunto = 'teste'"

_SINGLE_TASK_MAX_ROWS = 2_000
_HASH_BUCKETS = 1 << 30


def for_many_passes(
    df: DataFrame, key_cols: list[str], max_rows_per_task: int = 1_000_000
) -> DataFrame:
    """Deterministically repartition, sort and checkpoint ``df``, which must be unique on ``key_cols``.

    MLlib generates random numbers per partition, so this makes training reproducible on any cluster, and executor loss
    only requires rereading the checkpoint. Task overhead recurs every iteration, so partitions double as rows quadruple.
    """
    df = checkpoint(df)
    row_count = df.count()
    doublings = ceil(log(max(row_count / _SINGLE_TASK_MAX_ROWS, 1), 4))
    num_partitions = max(2**doublings, ceil(row_count / max_rows_per_task))
    return checkpoint(
        df.repartition(num_partitions, *key_cols).sortWithinPartitions(key_cols)
    )


def _with_class_sizes(df: DataFrame, label_col: str) -> DataFrame:
    """Add ``sizes``, an array with the training row counts for classes 0 and 1 of ``label_col``."""
    sizes = df.filter(IS_TRAINING).agg(
        F.array(*(F.count_if(F.col(label_col) == value) for value in (0, 1)))
    )
    return df.withColumn("sizes", sizes.scalar())


def with_class_weight(df: DataFrame, label_col: str) -> DataFrame:
    """Add the class weight ``peso`` to training rows, giving both classes of the 0/1 label equal total weight."""
    sizes = F.col("sizes")
    weight = F.when(
        F.expr(IS_TRAINING), (sizes[0] + sizes[1]) / (2 * sizes[F.col(label_col)])
    )
    return _with_class_sizes(df, label_col).withColumn("peso", weight).drop("sizes")


def sample_per_class(df: DataFrame, label_col: str, max_rows: int) -> DataFrame:
    """Hash-sample each class of the 0/1 label to about ``max_rows`` training rows, keeping smaller classes in full."""
    is_sampled = (
        random_bucket("training", _HASH_BUCKETS)
        < max_rows * _HASH_BUCKETS / F.col("sizes")[F.col(label_col)]
    )
    return _with_class_sizes(df, label_col).filter(is_sampled).drop("sizes")


def with_undersample(df: DataFrame, label_col: str) -> DataFrame:
    """Add ``subamostra``, flagging all minority-class training rows and an equal-sized majority-class sample."""
    ranked = with_row_number(
        df.withColumn("lot", deterministic_random("undersample")),
        ["lot", "numero"],
        ["conjunto", label_col],
    )
    is_sampled = F.expr(IS_TRAINING) & (F.col("posicao") <= F.array_min("sizes"))
    return _with_class_sizes(ranked, label_col).select(
        *df.columns, is_sampled.alias("subamostra")
    )


def stratified_split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split eligible incidents into training and test sets, with two ways to rebalance the rare violation class.

    About 20% of each class is held out by hashing the ticket number, so each ticket's split is stable.
    Training rows get a balanced class weight (``peso``), and ``subamostra`` flags a balanced, undersampled
    subset of them. Test rows keep the original class distribution.
    """
    eligible = read_silver(spark, data_dir).filter(is_eligible())
    split = eligible.select(
        "numero", F.col("kpi_violado").alias("classe"), holdout().alias("conjunto")
    )
    return with_class_weight(with_undersample(split, "classe"), "classe").select(
        *split.columns, "peso", "subamostra"
    )
