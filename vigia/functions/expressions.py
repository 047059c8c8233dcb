"""General column helpers: lookups, bucketing, traffic light statuses and safe division."""

from collections.abc import Callable, Iterable, Mapping
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

T = TypeVar("T")

ColumnOrName = Column | str
Label = str | int | None


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in ``select``, ``groupBy`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def explode_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Explode each input row into one row per record, for use in ``select``. All records must have the same keys."""
    return F.inline(F.array(*(F.struct(*alias_columns(record)) for record in records)))


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so Spark does not inline it into each downstream filter."""
    return F.explode(F.array(expr))


def built_once(rule: Callable[[], T]) -> Callable[[], T]:
    """Cache the column expressions built by ``rule`` for the lifetime of the Spark context.

    Every column operation is a JVM call, which adds up for the large expressions that most jobs share.
    """
    cached_rule = lru_cache(maxsize=1)(lambda context: rule())
    return wraps(rule)(lambda: cached_rule(SparkContext.getOrCreate()))


def first_match(
    branches: Iterable[tuple[Column, Label | Column]], default: Label = None
) -> Column:
    """Build a CASE WHEN expression that returns the value for the first true condition."""
    first, *rest = branches
    case_expr = F.when(*first)
    for condition, value in rest:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def lookup(
    key: ColumnOrName, mapping: Mapping[Label, Label], default: Label = None
) -> Column:
    """Look up ``key`` in a small, static ``mapping``."""
    key = as_column(key)
    return first_match(
        ((key == map_key, value) for map_key, value in mapping.items()), default
    )


def bucketize(
    value: ColumnOrName, thresholds: Mapping[str, float], default: str
) -> Column:
    """Return the first label whose threshold ``value`` meets. Lower values and nulls get ``default``."""
    value = as_column(value)
    return first_match(
        ((value >= threshold, label) for label, threshold in thresholds.items()),
        default,
    )


def traffic_light(
    value: ColumnOrName, yellow_min: Column | int, red_min: Column | int
) -> Column:
    """Return a green, yellow or red status for a metric where higher is worse."""
    value = as_column(value)
    return (
        F.when(value < yellow_min, "verde")
        .when(value < red_min, "amarelo")
        .otherwise("vermelho")
    )


def excess_traffic_light(count: str, baseline_total: str, baseline_days: str) -> Column:
    """Rate ``count`` against the daily mean ``baseline_total / baseline_days``, using integer arithmetic.

    Green up to the mean, yellow if the excess is less than one or at most 25% of the mean, otherwise red.
    """
    total = F.col(baseline_total)
    days = F.col(baseline_days)
    excess = F.col(count) * days - total
    return (
        F.when(excess <= 0, "verde")
        .when((excess < days) | (4 * excess <= total), "amarelo")
        .otherwise("vermelho")
    )


def or_zero(value: ColumnOrName) -> Column:
    return F.coalesce(value, F.lit(0))


def sum_where(condition: Column, amount: ColumnOrName) -> Column:
    """Sum ``amount`` over the rows in a group that match ``condition``; 0 if none match."""
    return F.sum(F.when(condition, as_column(amount)).otherwise(0))


def percent(value: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``value`` as a percentage of ``total``; null if ``total`` is null or 0."""
    return F.try_divide(100.0 * as_column(value), total)


def percent_where(condition: Column) -> Column:
    """Return the percentage of rows in a group that match ``condition``."""
    return percent(F.count_if(condition), F.count("*"))


def percent_above(value: ColumnOrName, baseline: ColumnOrName) -> Column:
    """Return the percent change from ``baseline`` to ``value``; null if ``baseline`` is null or 0."""
    return percent(as_column(value).cast("double") - as_column(baseline), baseline)


def is_finite(value: ColumnOrName) -> Column:
    """Check whether ``value`` is finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return F.abs(value) < float("inf")


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def divide_to_two_decimals(dividend: Column, divisor: Column, precision: int) -> Column:
    """Divide two integers and round the exact quotient to two decimal places, half away from zero.

    Decimal division would round twice, so the hundredths are computed with integer division. The result
    is null if ``divisor`` is 0 or the quotient needs more than ``precision`` digits.
    """
    magnitude = F.abs(dividend.cast("decimal(32)"))
    denominator = divisor.cast("decimal(19)")
    hundredths = F.when(dividend < 0, -1).otherwise(1) * integer_divide(
        200 * magnitude + denominator, 2 * denominator
    )
    quotient = (hundredths.cast("decimal(19)") / 100).try_cast(
        f"decimal({precision}, 2)"
    )
    return F.when(magnitude < denominator * 10 ** (precision - 2), quotient)
