"""Exact percentiles for groups of any size.

The built-in ``percentile`` collects all distinct values of a group in one task. Here, a first pass builds
a histogram with narrow logarithmic buckets to find those containing the target ranks. A second pass
filters to those buckets and sorts each one independently.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigia.functions.expressions import or_zero
from vigia.operators.joins import broadcast_if_small
from vigia.operators.ranking import preceding_rows_window


@dataclass(frozen=True)
class Rollup:
    """Overlapping groups, such as each priority and all priorities, or a day and the weeks that contain it.

    The ``cells`` columns partition the rows into disjoint cells. ``groups`` is an array of structs, computed from
    those columns, that lists the groups of a cell. Only per-cell aggregates are replicated to the groups.
    """

    cells: Sequence[str]
    groups: Column

    def apply(self, cell_aggregates: DataFrame) -> DataFrame:
        return cell_aggregates.select("*", F.inline(self.groups))


def _find_rank_buckets(
    ranks: Sequence[Column], histogram: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return the buckets needed to interpolate ``ranks``, with the group ``_total`` and preceding weight ``_before``."""
    window = Window.partitionBy(*by).orderBy("_bucket")
    cumulative = histogram.withColumns(
        {
            "_before": or_zero(
                F.sum("_weight").over(
                    window.rangeBetween(Window.unboundedPreceding, -1)
                )
            ),
            "_through": F.sum("_weight").over(window),
            "_total": F.sum("_weight").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )
    is_target = reduce(
        or_,
        ((rank > F.col("_before") - 1) & (rank < F.col("_through")) for rank in ranks),
    )
    return cumulative.filter(is_target).drop("_weight", "_through")


def _interpolate_at_rank(rank: Column) -> Column:
    """Return an aggregate that linearly interpolates the value at a zero-based fractional ``rank``."""
    lower = F.max(F.when(F.col("_before") <= F.floor(rank), F.col("_value")))
    upper = F.max(F.when(F.col("_before") <= F.ceil(rank), F.col("_value")))
    return lower + (upper - lower) * F.max(rank - F.floor(rank))


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    weight: str | None = None,
    rollup: Rollup | None = None,
    bucket_width: float = 0.001,
) -> DataFrame:
    """Compute the named ``quantiles`` of ``value_col`` with linear interpolation, returning one row per group.

    ``df`` is read twice, and each row represents ``weight`` identical observations. Null values are skipped, and
    grouping keys must not be null. With a ``rollup``, ``by`` names the fields of its groups. ``bucket_width`` is
    relative to the values and affects only performance, never the result.
    """
    cell_cols = rollup.cells if rollup else by
    ranks = {
        name: (F.col("_total") - 1) * quantile for name, quantile in quantiles.items()
    }
    value = F.col(value_col).cast("double")
    bucketed = df.filter(value.isNotNull()).select(
        *cell_cols,
        value.alias("_value"),
        (F.col(weight) if weight else F.lit(1)).alias("_weight"),
        or_zero(F.floor(F.signum(value) * F.log1p(F.abs(value)) / bucket_width)).alias(
            "_bucket"
        ),
    )
    histogram = bucketed.groupBy(*cell_cols, "_bucket").agg(
        F.sum("_weight").alias("_weight")
    )
    target_buckets = _find_rank_buckets(
        list(ranks.values()), rollup.apply(histogram) if rollup else histogram, by
    )
    offset_in_bucket = or_zero(
        F.sum("_weight").over(preceding_rows_window([*by, "_bucket"], "_value"))
    )
    return (
        bucketed.join(broadcast_if_small(target_buckets), [*cell_cols, "_bucket"])
        .groupBy(*by, "_bucket", "_before", "_total", "_value")
        .agg(F.sum("_weight").alias("_weight"))
        .withColumn("_before", F.col("_before") + offset_in_bucket)
        .groupBy(*by)
        .agg(*(_interpolate_at_rank(rank).alias(name) for name, rank in ranks.items()))
    )
