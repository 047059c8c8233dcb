"""Columns shared by all dashboards: short priority, deadline, opening shift and resolution time."""

from itertools import pairwise
from math import sqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.domain import MAX_RESOLUTION_HOURS
from vigia.functions.calendar import Period, seconds_between
from vigia.functions.expressions import built_once, first_match
from vigia.functions.incident import (
    is_closed,
    opening_shift,
    short_deadline_hours,
    short_priority,
)
from vigia.sources.tables import Inputs, read_incidents
from vigia.warehouse.silver import read_silver, to_silver

# Candidate units for ``duracao``, in seconds, and the minimum row count needed to infer the unit.
DURATION_UNITS = (1, 60, 3600)
MIN_ROWS_FOR_UNIT = 20


def has_resolution_time() -> Column:
    """Match closed incidents with a resolution timestamp and a positive resolution time."""
    return is_closed() & F.isnotnull("resolvido") & (F.col("horas") > 0)


def is_valid_resolution() -> Column:
    """Match incidents with a resolution time up to ``MAX_RESOLUTION_HOURS``; longer ones are assumed abandoned."""
    return has_resolution_time() & (F.col("horas") <= MAX_RESOLUTION_HOURS)


def _is_median_at_most(value: Column, threshold: float) -> Column:
    """Test median <= ``threshold`` by aggregating counts on each side, averaging the two middle values on a tie."""
    is_at_or_below = value <= threshold
    count_diff = 2 * F.count_if(is_at_or_below) - F.count("*")
    midpoint = (
        F.max(F.when(is_at_or_below, value)) + F.min(F.when(~is_at_or_below, value))
    ) / 2
    return F.when(count_diff == 0, midpoint <= threshold).otherwise(count_diff > 0)


@built_once
def _nearest_unit() -> Column:
    small_sample_case = (F.count("*") < MIN_ROWS_FOR_UNIT, DURATION_UNITS[0])
    ratio = F.col("ratio")
    cases = [
        (_is_median_at_most(ratio, sqrt(unit * next_unit)), unit)
        for unit, next_unit in pairwise(DURATION_UNITS)
    ]
    return first_match([small_sample_case, *cases], DURATION_UNITS[-1])


def infer_duration_unit(silver: DataFrame) -> DataFrame:
    """Return one row with ``fator``, the unit closest on a log scale to the median of elapsed seconds / ``duracao``.

    The median is only compared with the geometric midpoints between units, which avoids a sort.
    """
    ratio = seconds_between("aberto", "resolvido") / F.col("duracao")
    ratios_df = silver.filter("resolvido > aberto AND duracao > 0").select(
        ratio.alias("ratio")
    )
    return ratios_df.agg(_nearest_unit().alias("fator"))


def with_short_priority(incidents_df: DataFrame) -> DataFrame:
    """Add the normalized priority code as ``prio``."""
    return incidents_df.withColumn("prio", short_priority())


@built_once
def _derived_columns() -> dict[str, Column]:
    seconds = F.coalesce(
        seconds_between("aberto", "resolvido"),
        F.col("duracao").cast("double") * F.col("fator"),
    )
    return {
        "limite_h": short_deadline_hours(),
        "turno": opening_shift(),
        "segundos": seconds,
        "horas": seconds / 3600,
    }


def with_dashboard_columns(silver: DataFrame, unit: Column) -> DataFrame:
    """Add ``prio``, ``limite_h``, ``turno``, ``fator``, and the resolution time in ``segundos`` and ``horas``."""
    return silver.withColumns({"prio": short_priority(), "fator": unit}).withColumns(
        _derived_columns()
    )


def _inferred_unit(spark: SparkSession, data_dir: str) -> Column:
    """Infer the duration unit ignoring slicer filters, since it applies to the whole export."""
    return infer_duration_unit(
        read_silver(spark, Inputs.of(data_dir).selecting(None))
    ).scalar()


def read_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read silver with the dashboard columns. The unit is only inferred if a query uses the resolution time."""
    return with_dashboard_columns(
        read_silver(spark, data_dir), _inferred_unit(spark, data_dir)
    )


def read_resolutions(spark: SparkSession, data_dir: str, period: Period) -> DataFrame:
    """Return the ``read_base`` rows with a valid resolution in ``period``.

    The period filter uses the raw columns to allow predicate pushdown. The full scan to infer the unit only runs
    if one of these incidents has no opening time.
    """
    ended_in_period = period.holds("resolvido") | (
        F.isnull("resolvido") & period.holds("encerrado")
    )
    period_df = read_incidents(spark, data_dir).filter(ended_in_period)
    unit = (
        F.lit(1)
        if period_df.filter("aberto IS NULL").isEmpty()
        else _inferred_unit(spark, data_dir)
    )
    return with_dashboard_columns(to_silver(period_df), unit).filter(
        is_valid_resolution()
    )


def dashboard_incident_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident's short priority, deadline, opening shift and resolution time in hours.

    ``prio`` is the priority normalized to P1 through P5, and ``limite_h`` is its deadline. ``horas`` runs from
    opening to resolution. If a timestamp is missing, it falls back to ``duracao``, whose unit exports do not
    specify; ``fator`` is that unit in seconds, inferred from incidents with both timestamps and a duration.
    """
    return read_base(spark, data_dir).select(
        "numero", "prio", "limite_h", "turno", "fator", "horas"
    )
