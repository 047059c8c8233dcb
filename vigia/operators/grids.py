"""Reshape counts: unpivot several dimensions in one pass and zero-fill missing rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigia.functions.expressions import alias_columns, or_zero
from vigia.session import checkpoint


def unpivot_dimensions(
    df: DataFrame, dimensions: Mapping[str, Column] | Sequence[str], *id_cols: str
) -> DataFrame:
    """Unpivot to ``id_cols``, ``dimensao`` and ``valor``, with one row per input row and non-null dimension.

    ``dimensions`` is a list of string columns or a mapping of names to string expressions.
    """
    if isinstance(dimensions, Mapping):
        df = df.select(*id_cols, *alias_columns(dimensions))
    return df.unpivot(list(id_cols), list(dimensions), "dimensao", "valor").filter(
        "valor IS NOT NULL"
    )


def collect_map(key: str, value: Column | str) -> Column:
    """Aggregate a group's rows into a map, skipping null keys. Use only for low-cardinality keys, such as days."""
    return F.map_from_entries(
        F.collect_list(F.when(F.isnotnull(key), F.struct(key, value)))
    )


def collect_in_order(value_col: str) -> Column:
    """Aggregate ``value_col`` from a group's ranked rows into an array ordered by ``posicao``."""
    return F.sort_array(F.collect_list(F.struct("posicao", value_col)))[value_col]


def fill_missing_cells(
    counts: DataFrame, by: Sequence[str], cell_col: str, all_cells: Column
) -> DataFrame:
    """Expand each group of ``counts`` to one row per element of the array ``all_cells``, such as the hours of a day.

    All columns except ``by`` and ``cell_col`` are counts, and are 0 in the added rows. A row with a null
    ``cell_col`` represents a group that has no counts at all.
    """
    measures = [name for name in counts.columns if name not in (*by, cell_col)]
    cell_counts = F.col("_known")[F.col(cell_col)]
    return (
        counts.groupBy(*by)
        .agg(collect_map(cell_col, F.struct(*measures)).alias("_known"))
        .withColumn(cell_col, F.explode(all_cells))
        .select(
            *by,
            cell_col,
            *(or_zero(cell_counts[name]).alias(name) for name in measures)
        )
    )


def fill_missing_days(
    counts: DataFrame, by: Sequence[str] = (), shared_calendar: bool = False
) -> DataFrame:
    """Zero-fill the dates (``data``) missing from each series of daily counts.

    Each series covers its own date range, or the range of all series if ``shared_calendar`` is set.
    Each row is exploded over the gap that follows it, which avoids a join with a calendar table.
    """
    measures = [name for name in counts.columns if name not in (*by, "data")]
    start_date = end_date = F.col("data")
    if shared_calendar:
        counts = checkpoint(counts)
        start_date = counts.agg(F.min("data")).scalar()
        end_date = counts.agg(F.max("data")).scalar()
    window = Window.partitionBy(*by).orderBy("data")
    fill_range = {
        "_from": F.when(F.lag("data").over(window).isNull(), F.col("_first")).otherwise(
            F.col("data")
        ),
        "_to": F.coalesce(F.date_sub(F.lead("data").over(window), 1), "_last"),
    }
    is_observed = F.col("_day") == F.col("data")
    filled_measures = {
        name: F.when(is_observed, F.col(name)).otherwise(0) for name in measures
    }
    return (
        counts.withColumns({"_first": start_date, "_last": end_date})
        .withColumns(fill_range)
        .withColumn("_day", F.explode(F.sequence("_from", "_to")))
        .select(*by, F.col("_day").alias("data"), *alias_columns(filled_measures))
    )
