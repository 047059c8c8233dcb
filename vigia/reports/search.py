"""Search incidents by period, slicers and free text."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession

from vigia.domain import REFERENCE_DAY
from vigia.functions.calendar import Period
from vigia.functions.strings import contains_ignore_case
from vigia.reports.base import read_base
from vigia.reports.slicers import matches_slicers
from vigia.sources.store import Store

SEARCHED_COLUMNS = ("produto", "categoria", "item_configuracao", "descricao_resumida")
LISTED_COLUMNS = (
    "numero",
    "aberto",
    "prio",
    "turno",
    "grupo_designado",
    "produto",
    "status",
    "kpi_violado_texto",
    "descricao_resumida",
)


def filter_by_text(df: DataFrame, text: str) -> DataFrame:
    """Keep rows containing ``text`` as a case-insensitive literal substring. An empty string disables the filter."""
    if not text:
        return df
    return df.filter(
        reduce(or_, (contains_ignore_case(name, [text]) for name in SEARCHED_COLUMNS))
    )


def incident_search_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: date = REFERENCE_DAY,
    days: int = 30,
    priorities: Sequence[str] = ("P1", "P2", "P3"),
    shifts: Sequence[str] = ("Manhã", "Tarde"),
    teams: Sequence[str] = (),
    text: str = "monitoring",
) -> DataFrame:
    """Filter incidents by period, priorities, shifts, teams and search text, and export the matches as CSV.

    An incident must have been opened in the ``days`` up to ``day`` and match every filter; an empty list or string
    disables that filter. The text search is case-insensitive and covers product, category, asset and title.
    """
    store = Store(spark, out_dir)
    recent = read_base(spark, data_dir).filter(Period.ending(day, days).holds("aberto"))
    filtered = recent.filter(matches_slicers(priorities, shifts, teams))
    store.export("busca_csv", filter_by_text(filtered, text).select(*LISTED_COLUMNS))
    return store.read_export("busca_csv")
