"""Headline KPIs precomputed for every slicer combination, so dashboards only need a lookup."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.domain import REFERENCE_DAY, SHIFTS, SHORT_PRIORITIES
from vigia.functions.calendar import Period
from vigia.functions.expressions import alias_columns, percent, sum_where
from vigia.functions.incident import is_eligible, is_self_closed
from vigia.reports.base import is_valid_resolution, read_base
from vigia.reports.daily_operations import NEAR_VIOLATION
from vigia.sources.logs import read_risk_scores

ALL_OPTION = "Todos"

_CRITICAL_PRIORITIES = ("P1", "P2")


def _explode_slicer_options(*options: Column) -> Column:
    """Explode each row into one row per matching (non-null) slicer option."""
    return F.explode(F.array_compact(F.array(*options)))


def build_slicer_cards(
    base: DataFrame, scores: DataFrame, day: date, fall_back: bool
) -> DataFrame:
    """Build the KPI cards, pre-aggregating by priority, shift and team before fanning out to slicer combinations."""
    is_critical = F.col("prio").isin(*_CRITICAL_PRIORITIES)
    opened_on_day = Period.ending(day, 1).holds("aberto")
    opened_in_month = Period.of_months(day, 0, 0).holds("aberto")
    resolved_in_week = is_valid_resolution() & Period.ending(day, 7).holds("resolvido")
    card_filters = {
        "abertos": F.lit(True),
        "criticos": is_critical,
        "humanos": ~is_self_closed(),
        "quase_violacoes": F.isnotnull("probabilidade"),
    }
    aggregations = {
        **{
            name: F.count_if(condition & opened_on_day)
            for name, condition in card_filters.items()
        },
        **{
            f"ever_{name}": F.count_if(condition)
            for name, condition in card_filters.items()
        },
        "resolutions": F.count_if(resolved_in_week),
        "seconds": sum_where(resolved_in_week, "segundos"),
        "violacoes": sum_where(opened_in_month, "kpi_violado"),
        "eligible": F.count_if(opened_in_month & is_eligible()),
        "in_time": F.count_if(
            opened_in_month & is_eligible() & (F.col("kpi_violado") == 0)
        ),
    }
    all_option = F.lit(ALL_OPTION)
    priority = F.col("prio")
    shift = F.col("turno")
    team = F.col("grupo_designado")
    priority_options = [
        F.when(priority.isin(*SHORT_PRIORITIES), priority),
        F.when(is_critical, ",".join(_CRITICAL_PRIORITIES)),
    ]
    slicer_totals = (
        base.join(
            scores.filter(F.col("probabilidade") > NEAR_VIOLATION), "numero", "left"
        )
        .groupBy(priority, shift, team)
        .agg(*alias_columns(aggregations))
        .withColumn("prio", _explode_slicer_options(all_option, *priority_options))
        .withColumn(
            "turno",
            _explode_slicer_options(all_option, F.when(shift.isin(*SHIFTS), shift)),
        )
        .withColumn(
            "por_equipe",
            _explode_slicer_options(F.lit(False), F.when(team.isNotNull(), True)),
        )
        .groupBy(
            "prio",
            "turno",
            "por_equipe",
            F.when(F.col("por_equipe"), team).otherwise(all_option).alias("equipe"),
        )
        .agg(*(F.sum(name).alias(name) for name in aggregations))
    )
    is_empty = F.col("abertos") == 0
    metrics = {
        "dia_vazio": is_empty,
        **{
            name: F.when(is_empty & fall_back, F.col(f"ever_{name}")).otherwise(
                F.col(name)
            )
            for name in card_filters
        },
        "mttr_semana_h": F.try_divide("seconds", "resolutions") / 3600,
        "violacoes": F.col("violacoes"),
        "cumprimento_pct": percent("in_time", "eligible"),
    }
    return slicer_totals.select(
        "prio", "turno", "por_equipe", "equipe", *alias_columns(metrics)
    )


def dashboard_slicer_cards(
    spark: SparkSession,
    data_dir: str,
    day: date = REFERENCE_DAY,
    fall_back: bool = True,
) -> DataFrame:
    """Return the day's headline KPIs for every combination of priority, shift and team that matches an incident.

    'Todos' means no filter. If a combination has no incidents opened on ``day``, ``dia_vazio`` is set and, with
    ``fall_back``, its four counts use all-time totals so that the cards are not blank. The MTTR for the week up to
    ``day``, and the violations and compliance for its month, never fall back.
    """
    return build_slicer_cards(
        read_base(spark, data_dir), read_risk_scores(spark, data_dir), day, fall_back
    )
