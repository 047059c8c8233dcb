"""Problem management reports: themes prioritized for root-cause analysis, and addressable incident volume."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.domain import REFERENCE_DAY
from vigia.functions.calendar import Period
from vigia.functions.expressions import (
    bucketize,
    alias_columns,
    or_zero,
    percent,
    percent_where,
    sum_where,
)
from vigia.functions.incident import is_eligible, short_priority
from vigia.operators.timelines import count_daily_repeats, with_item
from vigia.reports.themes import (
    RECENT_DAYS,
    is_above_median,
    last_week,
    reliable_rate,
    three_weeks_before,
    weekly_growth,
    with_theme_names,
)
from vigia.reports.slicers import with_slicers
from vigia.session import checkpoint
from vigia.sources.logs import read_themed_incidents, read_themes
from vigia.sources.store import Store
from vigia.sources.tables import read_table
from vigia.warehouse.silver import read_silver

# Maps each backlog action to its points and the SQL predicate that triggers it.
BACKLOG_RULES = {
    "ola": (3, "violacao_pct > 10"),
    "causa_raiz": (3, "repeticao_pct > 60"),
    "agrupar": (2, "pct_com_pai > 30"),
    "capacidade": (2, "saturacao"),
    "escalonar": (2, "p12_pct > 20"),
    "em_alta": (2, "crescimento_pct > 50"),
    "suprimir": (1, "muito_volume AND p12_pct < 5"),
}
BACKLOG_PRIORITIES = {"Alta": 5, "Média": 3}


def _compute_theme_metrics(recent_incidents: DataFrame, day: date) -> DataFrame:
    period_counts = (
        F.count_if(period.holds("aberto"))
        for period in (last_week(day), three_weeks_before(day))
    )
    theme_metrics = recent_incidents.groupBy("tema").agg(
        F.count("*").alias("incidentes"),
        reliable_rate(
            sum_where(F.col("eligible"), "kpi_violado"), F.count_if("eligible")
        ).alias("violacao_pct"),
        percent_where(F.col("tem_pai") == 1).alias("pct_com_pai"),
        percent_where(F.col("critical")).alias("p12_pct"),
        weekly_growth(*period_counts).alias("crescimento_pct"),
    )
    count_with_asset = F.sum("incidentes")
    repeat_rates = (
        count_daily_repeats(with_item(recent_incidents), ["tema", "item"])
        .groupBy("tema")
        .agg(
            reliable_rate(
                count_with_asset - F.count_if("inedito"), count_with_asset
            ).alias("repeticao_pct")
        )
    )
    return theme_metrics.join(repeat_rates, "tema", "left")


def _recommendation_columns() -> dict[str, Column]:
    score = sum(
        F.when(F.expr(rule), points).otherwise(0)
        for points, rule in BACKLOG_RULES.values()
    )
    actions = [
        F.when(F.expr(rule), action) for action, (_, rule) in BACKLOG_RULES.items()
    ]
    return {
        "score": score,
        "prioridade": bucketize(score, BACKLOG_PRIORITIES, "Baixa"),
        "acoes": F.array_compact(F.array(*actions)),
    }


def build_problem_backlog(
    silver: DataFrame, themes: DataFrame, theme_names: DataFrame, period: Period
) -> DataFrame:
    """Compute ``problem_backlog`` for the given silver rows and period. The theme join is checkpointed to run once."""
    flags = {"eligible": is_eligible(), "critical": short_priority().isin("P1", "P2")}
    recent_incidents = checkpoint(
        silver.filter(period.holds("aberto"))
        .select(
            "numero",
            "aberto",
            "item_configuracao",
            "kpi_violado",
            "tem_pai",
            *alias_columns(flags)
        )
        .join(themes, "numero")
        .drop("numero")
    )
    metric_cols = [
        "violacao_pct",
        "repeticao_pct",
        "pct_com_pai",
        "saturacao",
        "p12_pct",
        "crescimento_pct",
    ]
    return (
        with_theme_names(
            _compute_theme_metrics(recent_incidents, period.last), theme_names
        )
        .withColumn("muito_volume", is_above_median("incidentes"))
        .select(
            "tema",
            "incidentes",
            *metric_cols,
            *alias_columns(_recommendation_columns())
        )
    )


@with_slicers
def problem_backlog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: date = REFERENCE_DAY,
) -> DataFrame:
    """Score each theme from the last 30 days for root-cause analysis and recommend actions.

    Each matching rule in ``BACKLOG_RULES`` adds its points to ``score`` and its action to ``acoes``;
    the supporting metrics are in the same row. The backlog is also exported as CSV, highest score first.
    """
    silver = read_silver(spark, data_dir)
    period = Period.ending(day, RECENT_DAYS)
    themes = read_themes(spark, data_dir, silver.filter(period.holds("aberto")))
    backlog = checkpoint(
        build_problem_backlog(
            silver, themes, read_table(spark, data_dir, "theme_names"), period
        )
    )
    csv_rows = backlog.withColumn("acoes", F.array_join("acoes", " · "))
    Store(spark, out_dir).export(
        "backlog_csv", csv_rows.orderBy(F.desc("score"), "tema")
    )
    return backlog


def compute_addressable_volume(
    incidents: DataFrame, theme_names: DataFrame
) -> DataFrame:
    """Compute ``addressable_volume`` from incidents that have a ``tema`` column."""
    theme_counts = incidents.groupBy("tema").agg(
        F.count("*").alias("count"), F.count("incidente_pai").alias("children")
    )
    total = F.sum("count")
    saturation = sum_where(F.col("saturacao"), "count")
    duplicates = F.sum("children")
    steps = {
        "total": total,
        "saturacao": saturation,
        "duplicados": duplicates,
        "restante": total - saturation - duplicates,
        "ambos": sum_where(F.col("saturacao"), "children"),
    }
    return (
        with_theme_names(theme_counts, theme_names)
        .agg(
            total.alias("whole"),
            *(or_zero(amount).alias(step) for step, amount in steps.items())
        )
        .unpivot("whole", None, "etapa", "incidentes")
        .select("etapa", "incidentes", percent("incidentes", "whole").alias("pct"))
    )


@with_slicers
def addressable_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much incident volume could be removed by adding capacity and grouping duplicate tickets.

    Returns waterfall chart steps: all themed incidents, those in saturation themes, those with a parent, and the rest.
    Incidents in both groups are subtracted twice, so the overlap is reported as the 'ambos' step.
    """
    return compute_addressable_volume(
        read_themed_incidents(spark, data_dir),
        read_table(spark, data_dir, "theme_names"),
    )
