"""Service level reports: deadline compliance and resolution time against their targets.

A resolution is a closed incident with a positive resolution time of at most thirty days.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigia.domain import (
    COMPLIANCE_TARGET_PCT,
    MAX_RESOLUTION_HOURS,
    MTTR_TARGET_HOURS,
    REFERENCE_DAY,
    SHORT_PRIORITIES,
)
from vigia.functions.calendar import Period, midnight, month_start
from vigia.functions.expressions import (
    alias_columns,
    or_zero,
    percent,
    percent_where,
    sum_where,
    traffic_light,
)
from vigia.functions.incident import is_closed, is_eligible, is_self_closed, opening_day
from vigia.operators.grids import fill_missing_cells, fill_missing_days
from vigia.operators.quantiles import Rollup, exact_quantiles
from vigia.operators.ranking import cumulative_window, top
from vigia.reports.base import (
    is_valid_resolution,
    has_resolution_time,
    read_base,
    read_resolutions,
)
from vigia.reports.daily_operations import get_next_day_forecasts
from vigia.reports.slicers import with_slicers
from vigia.session import checkpoint
from vigia.sources.logs import read_forecasts, read_risk_scores
from vigia.sources.tables import read_incidents
from vigia.warehouse.silver import read_silver, exceeds_deadline

MTTR_PERIOD_DAYS = (1, 7)
TOP_N_COSTLIEST_CATEGORIES = 10

# Fallback health score values when there is no baseline, and the weight of current risk in the historical score.
DEFAULT_DAILY_VOLUME = 70
HISTORY_VOLUME = 75
DEFAULT_RISK = 40
HISTORY_RISK_WEIGHT = 0.9

_PERIOD_KEYS = ["data", "dias", "prio"]
_VALUES_PER_BUCKET = 1_000_000


def _is_within_deadline() -> Column:
    return is_eligible() & (F.col("kpi_violado") == 0)


def _trailing_periods() -> Rollup:
    """Return a rollup mapping each resolution day to every trailing period containing it, by priority and 'Todas'."""
    period_keys = [
        [F.date_add("resolved_on", offset).alias("data"), F.lit(days).alias("dias")]
        for days in MTTR_PERIOD_DAYS
        for offset in range(days)
    ]
    priorities = [F.col("own_prio").alias("prio"), F.lit("Todas").alias("prio")]
    groups = [
        F.struct(*period_key, priority)
        for period_key in period_keys
        for priority in priorities
    ]
    return Rollup(["resolved_on", "own_prio"], F.array(*groups))


def _compute_period_totals(counts: DataFrame, periods: Rollup) -> DataFrame:
    """Total the resolutions, seconds and discarded tickets for each period that ends on a day with resolutions."""
    aggregations = {
        "n": sum_where(F.isnotnull("segundos"), "count"),
        "seconds": F.sum(F.col("count") * F.col("segundos")),
        "descartados": sum_where(F.isnull("segundos"), "count"),
    }
    return (
        periods.apply(counts.groupBy(*periods.cells).agg(*alias_columns(aggregations)))
        .groupBy(_PERIOD_KEYS)
        .agg(*(F.sum(name).alias(name) for name in aggregations))
        .filter("n > 0 AND prio != 'Outras'")
        .withColumn(
            "day_has_resolutions",
            F.bool_or(F.col("dias") == 1).over(Window.partitionBy("data")),
        )
        .filter("day_has_resolutions")
    )


def compute_resolution_times(base: DataFrame) -> DataFrame:
    """Compute ``mttr_by_priority``, pre-aggregating by day, priority and duration before fanning out to periods."""
    group_keys = {
        "resolved_on": F.to_date("resolvido"),
        "own_prio": F.when(
            F.col("prio").isin(*SHORT_PRIORITIES), F.col("prio")
        ).otherwise("Outras"),
        "segundos": F.when(F.col("horas") <= MAX_RESOLUTION_HOURS, F.col("segundos")),
    }
    counts = checkpoint(
        base.filter(has_resolution_time()).groupBy(*alias_columns(group_keys)).count()
    )
    periods = _trailing_periods()
    # Each bucket is replicated to sixteen groups, so keep buckets only as narrow as the number of values requires.
    width = min(max(_VALUES_PER_BUCKET / max(counts.count(), 1), 0.001), 0.5)
    percentiles = exact_quantiles(
        counts,
        _PERIOD_KEYS,
        "segundos",
        {"p50": 0.5, "p90": 0.9},
        weight="count",
        rollup=periods,
        bucket_width=width,
    )
    total_seconds = F.col("seconds")
    resolution_count = F.col("n")
    metrics = {
        "media_h": total_seconds / resolution_count / 3600,
        "mediana_h": F.col("p50") / 3600,
        "p90_h": F.col("p90") / 3600,
        "acima_da_meta": total_seconds > 3600 * MTTR_TARGET_HOURS * resolution_count,
    }
    totals = _compute_period_totals(counts, periods)
    return totals.join(percentiles, _PERIOD_KEYS).select(
        *_PERIOD_KEYS, "n", *alias_columns(metrics), "descartados"
    )


@with_slicers
def mttr_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily and trailing-week resolution times by priority, against the 48-hour target.

    Incidents are grouped by resolution date; grouping by opening date would bias recent values low, because slow
    incidents are still open. Returns one row per day, period length (``dias``) and priority ('Todas' for all) with
    the mean, exact median and 90th percentile in hours, and the count of tickets excluded as stale (``descartados``).
    """
    return compute_resolution_times(read_base(spark, data_dir))


def build_monthly_scorecard(silver: DataFrame) -> DataFrame:
    """Build ``monthly_ola_scorecard``, pre-aggregating by day to avoid a distinct count of days with incidents."""
    aggregations = {
        "incidentes": F.count("*"),
        "automaticos": F.count_if(is_self_closed()),
        "elegiveis": F.count_if(is_eligible()),
        "violacoes": F.sum("kpi_violado"),
        "in_time": F.count_if(_is_within_deadline()),
        "closed": F.count_if(is_closed()),
        "documented": sum_where(is_closed(), "tem_resolucao"),
    }
    monthly = (
        silver.filter("aberto IS NOT NULL")
        .groupBy(opening_day())
        .agg(*alias_columns(aggregations))
        .groupBy(month_start("data").alias("mes"))
        .agg(
            F.count("*").alias("days"),
            *(F.sum(name).alias(name) for name in aggregations),
        )
    )
    compliance = percent("in_time", "elegiveis")
    previous_month_window = Window.orderBy(
        12 * F.year("mes") + F.month("mes")
    ).rangeBetween(-1, -1)
    return monthly.select(
        "mes",
        "incidentes",
        (F.col("incidentes") / F.col("days")).alias("media_diaria"),
        "automaticos",
        (F.col("incidentes") - F.col("automaticos")).alias("humanos"),
        "elegiveis",
        "violacoes",
        compliance.alias("cumprimento_pct"),
        percent("documented", "closed").alias("solucao_pct"),
        (
            F.col("violacoes") - or_zero(F.max("violacoes").over(previous_month_window))
        ).alias("delta_violacoes"),
        (compliance - F.max(compliance).over(previous_month_window)).alias(
            "delta_cumprimento"
        ),
    )


@with_slicers
def monthly_ola_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each month for managers: volume, manual workload, deadline compliance and month-over-month change.

    Returns one row per opening month. ``cumprimento_pct`` is the percentage of eligible incidents that met their
    deadline, and ``solucao_pct`` is the percentage of closed incidents with a recorded resolution.
    """
    return build_monthly_scorecard(read_silver(spark, data_dir))


def compute_error_budget_burn(silver: DataFrame) -> DataFrame:
    """Compute ``error_budget_burn`` from silver rows."""
    daily = (
        silver.filter(is_eligible() & F.isnotnull("aberto"))
        .groupBy(opening_day())
        .agg(F.count("*").alias("elegiveis"), F.sum("kpi_violado").alias("violacoes"))
    )
    consumed = 100 * F.col("violacoes")
    budget = (100 - COMPLIANCE_TARGET_PCT) * F.col("elegiveis")
    burn_rate = or_zero(F.try_divide(consumed, budget))
    month_to_date = cumulative_window([month_start("data")], "data")
    last_30_days = Window.orderBy("data").rowsBetween(-29, 0)
    window_metrics = {
        "consumo_mes_pct": percent(
            F.sum(consumed).over(month_to_date), F.sum(budget).over(month_to_date)
        ),
        "dias_ruins_30": F.count_if(F.col("cor") == "vermelho")
        .over(last_30_days)
        .cast("int"),
    }
    return (
        fill_missing_days(daily)
        .withColumns({"burn": burn_rate, "cor": traffic_light(burn_rate, 1, 2)})
        .withColumns(window_metrics)
    )


@with_slicers
def error_budget_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the daily error budget burn rate, so teams can act before the monthly target is missed.

    The 95% target allows 5% of eligible incidents to miss their deadline. A ``burn`` of 1 consumes exactly that
    budget, and 2 or more flags the day red. Returns one row per calendar day with month-to-date budget consumption
    and the number of red days in the last thirty.
    """
    return compute_error_budget_burn(read_silver(spark, data_dir))


def compute_verdict_agreement(incidents: DataFrame) -> DataFrame:
    """Compute ``deadline_verdict_audit`` from raw incidents, since silver merges source and inferred verdicts."""
    is_overdue = exceeds_deadline()
    source_missed = F.col("kpi_violado") == "SIM"
    source_met = F.col("kpi_violado") == "NAO"
    source_only = F.count_if(source_missed & ~is_overdue)
    duration_only = F.count_if(source_met & is_overdue)
    return (
        incidents.filter(is_eligible() & is_overdue.isNotNull())
        .groupBy("prioridade")
        .agg(
            F.count_if(source_missed | source_met).alias("com_veredito"),
            source_only.alias("so_na_origem"),
            duration_only.alias("so_pela_duracao"),
            percent(
                source_only + duration_only, F.count_if(source_missed | source_met)
            ).alias("divergencia_pct"),
            F.count_if(F.isnull("kpi_violado")).alias("sem_veredito"),
            F.count_if(F.isnull("kpi_violado") & is_overdue).alias(
                "violacoes_inferidas"
            ),
        )
    )


def deadline_verdict_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ticket system's deadline verdicts with durations, to validate the verdicts inferred in silver.

    Covers eligible incidents with a duration. Returns one row per standard priority, counting incidents with a
    verdict, violations by the source only or by duration only, and incidents without a verdict that silver treats
    as violations. A high ``divergencia_pct`` means the configured deadlines no longer match the source system's.
    """
    return compute_verdict_agreement(read_incidents(spark, data_dir))


def compute_deadline_bands(resolutions: DataFrame) -> DataFrame:
    """Compute ``deadline_bands`` from ``read_resolutions`` rows."""
    hours = F.col("horas")
    deadline_hours = F.col("limite_h")
    aggregations = {
        "n": F.count(deadline_hours),
        "pct_no_prazo": percent_where(hours <= deadline_hours),
        "pct_ate_2x": percent_where(
            (hours > deadline_hours) & (hours <= 2 * deadline_hours)
        ),
        "pct_acima_2x": percent_where(hours > 2 * deadline_hours),
    }
    return resolutions.groupBy("prio").agg(*alias_columns(aggregations)).filter("n > 0")


@with_slicers
def deadline_bands(
    spark: SparkSession, data_dir: str, day: date = REFERENCE_DAY, days: int = 30
) -> DataFrame:
    """Report the distribution of resolution time relative to the deadline, per priority.

    For resolutions in the ``days`` up to ``day``, returns the percentages that met the deadline, took up to twice
    the deadline, and took more than twice the deadline.
    """
    return compute_deadline_bands(
        read_resolutions(spark, data_dir, Period.ending(day, days))
    )


def rank_categories_by_effort(resolutions: DataFrame) -> DataFrame:
    """Compute ``category_effort`` from ``read_resolutions`` rows."""
    # Sum seconds rather than fractional hours so that floating-point error does not break ties.
    aggregations = [
        F.round(F.sum("segundos"), 6).alias("seconds"),
        F.count("*").alias("incidentes"),
    ]
    categories = resolutions.groupBy("categoria").agg(*aggregations)
    ranked = top(
        categories, TOP_N_COSTLIEST_CATEGORIES, [F.desc("seconds"), "categoria"]
    )
    return ranked.selectExpr(
        "categoria", "posicao", "seconds / 3600 AS horas", "incidentes"
    )


@with_slicers
def category_effort(
    spark: SparkSession, data_dir: str, day: date = REFERENCE_DAY, days: int = 30
) -> DataFrame:
    """Return the top ten categories by total resolution hours.

    Fixes in these categories save the most time, and they often differ from those with the most incidents. Covers
    resolutions in the ``days`` up to ``day``.
    """
    return rank_categories_by_effort(
        read_resolutions(spark, data_dir, Period.ending(day, days))
    )


def _health_score_components() -> dict[str, Column]:
    is_report_day = F.col("periodo") == "dia"
    is_empty = F.col("opened") == 0
    forecast = F.col("forecast")
    compliance = percent("in_time", "eligible")
    max_score = F.lit(100)
    volume_score = F.coalesce(
        percent(F.when(forecast != 0, forecast), "opened"), F.lit(DEFAULT_DAILY_VOLUME)
    )
    return {
        "sla": or_zero(compliance),
        "mttr": F.when(is_empty, 0).otherwise(
            F.least(percent(F.lit(MTTR_TARGET_HOURS), "mean_hours"), max_score)
        ),
        "volume": F.when(
            is_report_day, F.least(F.greatest(volume_score, F.lit(0)), max_score)
        ).otherwise(HISTORY_VOLUME),
        "violacoes": F.when(is_empty, 0).otherwise(F.coalesce(compliance, max_score)),
        "risco": 100
        - F.col("risk") * F.when(is_report_day, 1.0).otherwise(HISTORY_RISK_WEIGHT),
    }


def compute_health_scores(
    base: DataFrame, scores: DataFrame, forecasts: DataFrame, day: date
) -> DataFrame:
    """Compute ``health_index`` from ``with_dashboard_columns`` rows and the current scores and forecasts."""
    totals = (
        base.filter(F.col("aberto") < midnight(day + timedelta(days=1)))
        .groupBy(
            F.when(F.col("aberto") < midnight(day), "historico")
            .otherwise("dia")
            .alias("periodo")
        )
        .agg(
            F.count("*").alias("opened"),
            F.count_if(is_eligible()).alias("eligible"),
            F.count_if(_is_within_deadline()).alias("in_time"),
            F.avg(F.when(is_valid_resolution(), F.col("horas"))).alias("mean_hours"),
        )
    )
    scalar_subqueries = {
        "forecast": get_next_day_forecasts(forecasts)
        .filter(F.col("data") == day)
        .agg(F.max("previsto"))
        .scalar(),
        "risk": scores.agg(
            F.coalesce(F.avg(100 * F.col("probabilidade")), F.lit(DEFAULT_RISK))
        ).scalar(),
    }
    components = _health_score_components()
    return (
        fill_missing_cells(totals, [], "periodo", F.lit(["dia", "historico"]))
        .withColumns(scalar_subqueries)
        .select("periodo", *alias_columns(components))
        .withColumn("eficiencia", sum(map(F.col, components)) / len(components))
    )


@with_slicers
def health_index(
    spark: SparkSession, data_dir: str, day: date = REFERENCE_DAY
) -> DataFrame:
    """Score operational health from 0 to 100 on five components, comparing one day with all prior history.

    Returns two rows for a radar chart. Higher is better for every component: deadline compliance, resolution time
    against target, volume against forecast, absence of violations and absence of predicted risk. ``eficiencia``
    is their mean.
    """
    base = read_base(spark, data_dir)
    scores = read_risk_scores(spark, data_dir)
    return compute_health_scores(base, scores, read_forecasts(spark, data_dir), day)
