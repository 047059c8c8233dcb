"""Top-k selection, row numbers and running sums without sorting a whole group in one task.

Every ``order`` must be a total ordering, so that results do not depend on partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from vigia.functions.expressions import ColumnOrName, alias_columns, or_zero
from vigia.session import checkpoint


def global_window() -> WindowSpec:
    """Return an unpartitioned window. Use only for small tables, such as one row per day, theme or regime."""
    return Window.partitionBy()


def preceding_rows_window(
    by: Sequence[ColumnOrName], *order: ColumnOrName
) -> WindowSpec:
    """Return a window over the group's rows before the current row."""
    return (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def cumulative_window(by: Sequence[ColumnOrName], *order: ColumnOrName) -> WindowSpec:
    """Return a window over the group's rows up to and including the current row."""
    return (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def top(
    rows: DataFrame, n: int, order: Sequence[ColumnOrName], by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their rank in ``posicao``.

    Each task keeps only its local top ``n`` per group before the shuffle, so large groups are cheap.
    When ``by`` is given, Spark applies this optimization for ``n`` up to 1000.
    """
    if not by:
        rows = rows.orderBy(*order).limit(n)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn("posicao", row_number).filter(F.col("posicao") <= n)


def get_latest_records(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the highest ``seq``."""
    return top(rows, 1, [F.desc("seq")], [key]).drop("posicao")


def leader(label_col: str, measure_col: str) -> Column:
    """Return an aggregate that selects the non-null label with the highest measure; ties go to the smallest label."""
    return F.min_by(
        label_col,
        F.when(F.isnotnull(label_col), F.struct(F.negative(measure_col), label_col)),
    )


def _range_partition_and_sort(
    rows: DataFrame, order: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition and sort the rows, adding the partition ID and a row ID that is consecutive within it.

    Spark samples the range boundaries, so a checkpoint fixes them before any downstream use.
    """
    id_columns = {
        "_slice": F.spark_partition_id(),
        "_counter": F.monotonically_increasing_id(),
    }
    return checkpoint(rows.orderBy(*order).withColumns(id_columns))


def with_row_number(
    rows: DataFrame, order: Sequence[ColumnOrName], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``posicao``, the one-based row number within each group, for groups of any size.

    One offset is broadcast per range partition and group in it. Grouping keys must therefore be non-null, with a
    cardinality that does not grow with the row count, such as a fixed list or calendar shifts.
    """
    partitioned = _range_partition_and_sort(rows, [*by, *order])
    preceding_count = or_zero(F.sum("size").over(preceding_rows_window(by, "_slice")))
    offsets = (
        partitioned.groupBy(*by, "_slice")
        .agg(F.count("*").alias("size"), F.min("_counter").alias("start"))
        .select(*by, "_slice", (preceding_count - F.col("start") + 1).alias("_offset"))
    )
    row_number = F.col("_counter") + F.col("_offset")
    return partitioned.join(F.broadcast(offsets), [*by, "_slice"]).select(
        *rows.columns, row_number.alias("posicao")
    )


def with_running_sums(
    rows: DataFrame, order: Sequence[ColumnOrName], **measures: Column
) -> DataFrame:
    """Add a running sum of each of ``measures``, up to and including the current row.

    Each range partition is summed independently, then offset by the totals of the preceding partitions.
    """
    partitioned = _range_partition_and_sort(rows.withColumns(measures), order)
    offset_window = preceding_rows_window([], "_slice")
    partition_window = cumulative_window(["_slice"], "_counter")
    preceding_totals = {
        f"_before_{name}": or_zero(F.sum(F.sum(name)).over(offset_window))
        for name in measures
    }
    offsets = partitioned.groupBy("_slice").agg(*alias_columns(preceding_totals))
    running_sums = {
        name: F.col(f"_before_{name}") + F.sum(name).over(partition_window)
        for name in measures
    }
    return partitioned.join(F.broadcast(offsets), "_slice").select(
        *rows.columns, *alias_columns(running_sums)
    )
