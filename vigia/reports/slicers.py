"""Dashboard slicers: filter any report by priority, shift and team."""

import inspect
from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.functions.incident import opening_shift, short_priority
from vigia.sources.tables import Inputs

_SLICERS = ("priorities", "shifts", "teams")


def matches_slicers(
    priorities: Sequence[str] = (),
    shifts: Sequence[str] = (),
    teams: Sequence[str] = (),
) -> Column:
    """Return a predicate matching ``priorities`` (short labels), ``shifts`` and ``teams``. Empty lists are ignored."""
    predicate = F.lit(True)
    team = F.col("grupo_designado")
    for column, values in (
        (short_priority(), priorities),
        (opening_shift(), shifts),
        (team, teams),
    ):
        if values:
            predicate &= column.isin(*values)
    return predicate


def with_slicers(report: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Add the ``matches_slicers`` parameters to a report, filtering its input incidents and their predictions.

    Forecasts are not filtered, because they cover the whole operation.
    """

    @wraps(report)
    def wrapper(spark: SparkSession, data_dir: str, *args, **kwargs) -> DataFrame:
        slicer_values = [kwargs.pop(name, ()) for name in _SLICERS]
        inputs = (
            Inputs.of(data_dir).selecting(matches_slicers(*slicer_values))
            if any(slicer_values)
            else data_dir
        )
        return report(spark, inputs, *args, **kwargs)

    signature = inspect.signature(report)
    keyword_only = inspect.Parameter.KEYWORD_ONLY
    slicer_params = [
        inspect.Parameter(name, keyword_only, default=(), annotation=Sequence[str])
        for name in _SLICERS
    ]
    wrapper.__signature__ = signature.replace(
        parameters=[*signature.parameters.values(), *slicer_params]
    )
    return wrapper
