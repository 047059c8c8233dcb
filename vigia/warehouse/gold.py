"""Gold layer: daily volume and deadline violations, overall and per team and priority.

Incidents are grouped by opening date (``data_referencia``). ``pct_violacao`` has two decimal places, and
its denominator is all incidents in the group, whether or not they count towards the KPI.
"""

import logging

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from vigia.functions.expressions import divide_to_two_decimals
from vigia.functions.incident import is_closed
from vigia.sources.store import Store
from vigia.warehouse.silver import read_silver

log = logging.getLogger(__name__)


def _group_by_day(silver: DataFrame, *group_cols: str) -> GroupedData:
    return silver.filter("aberto IS NOT NULL").groupBy(
        *group_cols, F.to_date("aberto").alias("data_referencia")
    )


def _violation_pct() -> Column:
    return divide_to_two_decimals(
        100 * F.sum("kpi_violado"), F.count("*"), precision=8
    ).alias("pct_violacao")


def kpi_by_team(silver: DataFrame) -> DataFrame:
    """Aggregate daily KPIs per team for ``kpi_por_equipe``."""
    # Sum as decimal so that corrupt durations cannot cause an overflow.
    total_seconds = F.sum(F.col("duracao").cast("decimal(22)"))
    return _group_by_day(
        silver.filter("grupo_designado IS NOT NULL"), "grupo_designado"
    ).agg(
        F.count("*").alias("total_incidentes"),
        F.sum("kpi_violado").alias("total_violacoes"),
        _violation_pct(),
        divide_to_two_decimals(total_seconds, F.count("duracao"), precision=18).alias(
            "duracao_media_seg"
        ),
    )


def kpi_by_priority(silver: DataFrame) -> DataFrame:
    """Aggregate daily KPIs per priority for ``kpi_por_prioridade``."""
    return _group_by_day(silver.filter("prioridade IS NOT NULL"), "prioridade").agg(
        F.count("*").alias("total_incidentes"),
        F.sum("kpi_violado").alias("total_violacoes"),
        _violation_pct(),
    )


def daily_volume(silver: DataFrame) -> DataFrame:
    """Aggregate daily incident volume and violations for ``incidentes_diarios``."""
    return _group_by_day(silver).agg(
        F.count("*").alias("total_abertos"),
        F.count_if(is_closed()).alias("total_encerrados"),
        F.sum("kpi_violado").alias("total_violacoes_kpi"),
        _violation_pct(),
    )


GOLD_TABLES = {
    "kpi_por_equipe": kpi_by_team,
    "kpi_por_prioridade": kpi_by_priority,
    "incidentes_diarios": daily_volume,
}


def load_gold(silver: DataFrame, store: Store, name: str) -> int:
    """Create or replace one of ``GOLD_TABLES`` and return its stored row count."""
    row_count = store.save(name, GOLD_TABLES[name](silver)).count()
    log.info("%s holds %d rows", name, row_count)
    return row_count


def _rebuild_gold_table(
    spark: SparkSession, data_dir: str, out_dir: str | None, name: str
) -> DataFrame:
    store = Store(spark, out_dir)
    load_gold(read_silver(spark, data_dir), store, name)
    return store.read(name)


def gold_kpi_team_daily(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the table of volume, violations and mean duration per team and day.

    Overwrites and returns ``kpi_por_equipe``. Incidents without a team or an opening time are excluded. The
    mean duration is in seconds and ignores nulls.
    """
    return _rebuild_gold_table(spark, data_dir, out_dir, "kpi_por_equipe")


def gold_kpi_priority_daily(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the table of volume and violations per priority and day.

    Overwrites and returns ``kpi_por_prioridade``. Labels are not normalised, so inconsistent spellings stay visible.
    """
    return _rebuild_gold_table(spark, data_dir, out_dir, "kpi_por_prioridade")


def gold_daily_volume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the table of incidents opened, closed and in violation per day.

    Overwrites and returns ``incidentes_diarios``. ``total_encerrados`` counts the incidents opened on that
    day that are currently closed, not the incidents closed on that day.
    """
    return _rebuild_gold_table(spark, data_dir, out_dir, "incidentes_diarios")
