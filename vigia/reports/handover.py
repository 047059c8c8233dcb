"""Shift handover reports: open incidents, their assigned teams and shift summaries."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigia.functions.calendar import (
    seconds_between,
    shift_code,
    shift_codes,
    shift_name,
    shift_start,
)
from vigia.functions.expressions import (
    ColumnOrName,
    as_column,
    excess_traffic_light,
    lookup,
    alias_columns,
    or_zero,
    percent,
)
from vigia.functions.incident import DEADLINE_STATES, deadline_state, opening_day
from vigia.functions.strings import format_brazilian_number
from vigia.operators.ranking import preceding_rows_window, leader, top, with_row_number
from vigia.reports.base import read_base
from vigia.reports.daily_operations import NEAR_VIOLATION
from vigia.reports.slicers import with_slicers
from vigia.sources.logs import (
    read_forecasts,
    read_predicted_durations,
    read_risk_scores,
)
from vigia.sources.tables import read_incidents

SHIFT_KEY = ["data", "turno"]
MAX_LISTED_TEAMS = 10

# A shift is within forecast if its error is within either the absolute (incidents) or the percentage tolerance.
FORECAST_TOLERANCE = 5
FORECAST_TOLERANCE_PCT = 10


def _shift_end(code: Column) -> Column:
    return shift_start(F.to_date("aberto"), code + 1)


def _is_open_at(timestamp: Column) -> Column:
    return F.isnull("resolvido") | (F.col("resolvido") > timestamp)


def get_open_at_shift_end(base: DataFrame) -> DataFrame:
    """Return one row per incident for each shift of its opening day that ended with the incident unresolved."""
    first_shift = shift_code("aberto")
    age_seconds = seconds_between("aberto", "shift_end")
    deadline_used_pct = percent(age_seconds, 3600 * F.col("limite_h"))
    return (
        base.filter(F.isnotnull("aberto") & _is_open_at(_shift_end(first_shift)))
        .withColumn("shift", F.explode(shift_codes(first_shift)))
        .withColumn("shift_end", _shift_end(F.col("shift")))
        .filter(_is_open_at(F.col("shift_end")))
        .select(
            opening_day(),
            shift_name("shift").alias("turno"),
            "numero",
            "grupo_designado",
            (F.col("shift") > first_shift).alias("herdado"),
            (age_seconds / 3600).alias("idade_h"),
            deadline_used_pct.alias("prazo_pct"),
            deadline_state(deadline_used_pct).alias("situacao"),
        )
    )


def build_handover_list(
    base: DataFrame, scores: DataFrame, durations: DataFrame
) -> DataFrame:
    """Rank each shift's open incidents, avoiding a per-shift window because an outage can heavily skew one shift."""
    remaining_hours = F.col("duracao_prevista") / 3600 - F.col("idade_h")
    prediction_cols = {
        "risco_pct": 100 * F.col("probabilidade"),
        "restante_h": F.when(remaining_hours < 0, 0.0).otherwise(remaining_hours),
    }
    open_incidents = (
        get_open_at_shift_end(base)
        .join(scores, "numero", "left")
        .join(durations, "numero", "left")
        .select(
            *SHIFT_KEY,
            "numero",
            "herdado",
            "idade_h",
            "prazo_pct",
            "situacao",
            *alias_columns(prediction_cols),
        )
    )
    return with_row_number(
        open_incidents, [F.desc("prazo_pct"), F.desc("risco_pct"), "numero"], SHIFT_KEY
    )


@with_slicers
def shift_handover_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the incidents open at the end of each shift, prioritized for the next shift.

    Returns one row per incident and opening-day shift that ended with it unresolved; ``herdado`` flags carryovers
    from an earlier shift. Each row has the age, percentage of the deadline used, risk score and predicted
    remaining hours. ``posicao`` ranks by deadline usage, then by risk, both descending.
    """
    scores = read_risk_scores(spark, data_dir)
    durations = read_predicted_durations(spark, data_dir)
    return build_handover_list(read_base(spark, data_dir), scores, durations)


def count_open_by_team(base: DataFrame) -> DataFrame:
    """Compute ``handover_by_team`` from the output of ``with_dashboard_columns``."""
    counts = {"abertos": F.count("*"), "herdados": F.count_if("herdado")}
    counts |= {
        name: F.count_if(F.col("situacao") == state)
        for name, state in DEADLINE_STATES.items()
    }
    team = F.coalesce("grupo_designado", F.lit("Sem grupo"))
    team_counts = (
        get_open_at_shift_end(base)
        .groupBy(*SHIFT_KEY, team.alias("equipe"))
        .agg(*alias_columns(counts))
    )
    return top(
        team_counts, MAX_LISTED_TEAMS, [F.desc("abertos"), "equipe"], SHIFT_KEY
    ).select(*SHIFT_KEY, "equipe", "posicao", *counts)


@with_slicers
def handover_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten teams with the most open incidents at the end of each shift.

    Each team's incidents are split by deadline state: overdue, over 75% elapsed, on time, or no deadline.
    """
    return count_open_by_team(read_base(spark, data_dir))


def _aggregate_shift_volume(incidents: DataFrame) -> DataFrame:
    team_counts = incidents.groupBy(*SHIFT_KEY, "grupo_designado").count()
    busiest_team = leader("grupo_designado", "count")
    return team_counts.groupBy(SHIFT_KEY).agg(
        F.sum("count").alias("registrados"), busiest_team.alias("equipe")
    )


def _aggregate_shift_risk(scored_incidents: DataFrame) -> DataFrame:
    score = F.col("probabilidade")
    return (
        scored_incidents.groupBy(*SHIFT_KEY, "produto")
        .agg(
            F.count_if(score > NEAR_VIOLATION).alias("risky"),
            F.round(F.avg(100 * score), 6).alias("mean_pct"),
        )
        .groupBy(SHIFT_KEY)
        .agg(
            F.sum("risky").alias("risco_alto"),
            leader("produto", "mean_pct").alias("produto"),
        )
    )


def _forecast_status() -> Column:
    actual = F.col("registrados")
    predicted = F.col("previsto").cast("double")
    abs_error = F.abs(actual - predicted)
    return (
        F.when(or_zero(predicted) == 0, "sem previsão")
        .when(
            (abs_error <= FORECAST_TOLERANCE)
            | (100 * abs_error <= FORECAST_TOLERANCE_PCT * predicted),
            "dentro",
        )
        .when(actual > predicted, "acima")
        .otherwise("abaixo")
    )


def _format_sentence(label: str, value: ColumnOrName) -> Column:
    """Format a label and value as a sentence. Returns null for a null value, so the summary omits it."""
    return F.concat(F.lit(f"{label}: "), as_column(value).cast("string"), F.lit("."))


def _summary_text() -> Column:
    status_text = lookup(
        "veredito", {"dentro": "dentro do", "acima": "acima do", "abaixo": "abaixo do"}
    )
    comparison = F.when(status_text.isNull(), "sem previsão").otherwise(
        F.format_string("%s previsto (%d)", status_text, "previsto")
    )
    day = F.date_format("data", "dd/MM/yyyy")
    return F.concat_ws(
        " ",
        F.format_string(
            "Turno %s de %s: %d incidente(s) registrado(s), %s.",
            "turno",
            day,
            "registrados",
            comparison,
        ),
        _format_sentence(
            "Média histórica do turno", format_brazilian_number("media_historica", 1)
        ),
        _format_sentence("Incidentes com risco alto", "risco_alto"),
        _format_sentence("Equipe mais acionada", "equipe"),
        _format_sentence("Produto de maior risco", "produto"),
        _format_sentence("Passam em aberto para o próximo turno", "passam"),
    )


def build_shift_summaries(
    base: DataFrame, scores: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """Compute ``shift_report`` from the output of ``with_dashboard_columns`` by joining per-shift aggregates."""
    incidents = base.filter("aberto IS NOT NULL").withColumn("data", opening_day())
    shift_forecasts = forecasts.filter("tipo = 'turno' AND horizonte = 'D+1'")
    historical_mean = F.avg("registrados").over(
        preceding_rows_window(["turno"], "data")
    )
    metric_cols = [
        "registrados",
        "previsto",
        "veredito",
        "media_historica",
        "risco_alto",
        "equipe",
        "produto",
        "passam",
    ]
    return (
        _aggregate_shift_volume(incidents)
        .join(
            shift_forecasts.selectExpr(
                "data_alvo AS data", "serie AS turno", "previsto"
            ),
            SHIFT_KEY,
            "left",
        )
        .join(
            _aggregate_shift_risk(incidents.join(scores, "numero")), SHIFT_KEY, "left"
        )
        .join(
            get_open_at_shift_end(base)
            .groupBy(SHIFT_KEY)
            .agg(F.count("*").alias("passam")),
            SHIFT_KEY,
            "left",
        )
        .fillna(0, subset=["risco_alto", "passam"])
        .withColumns(
            {"veredito": _forecast_status(), "media_historica": historical_mean}
        )
        .select(*SHIFT_KEY, *metric_cols, _summary_text().alias("resumo"))
    )


@with_slicers
def shift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the handover summary for each shift, as metrics and as Portuguese text (``resumo``).

    Returns one row per shift with new incidents: volume against the forecast and the shift's historical mean,
    high-risk incident count, busiest team, highest-risk product and number of incidents handed over.
    """
    scores = read_risk_scores(spark, data_dir)
    forecasts = read_forecasts(spark, data_dir)
    return build_shift_summaries(read_base(spark, data_dir), scores, forecasts)


def compute_team_deviations(incidents: DataFrame) -> DataFrame:
    """Compute ``team_shift_deviation``. Windows run over counts per shift and team rather than raw incidents."""
    history_cols = {
        "past_days": F.greatest(
            F.dense_rank().over(Window.partitionBy("shift").orderBy("data")) - 1,
            F.lit(1),
        ),
        "past_total": or_zero(
            F.sum("incidentes").over(
                preceding_rows_window(["shift", "grupo_designado"], "data")
            )
        ),
    }
    team_counts = (
        incidents.filter("aberto IS NOT NULL")
        .groupBy(opening_day(), shift_code("aberto").alias("shift"), "grupo_designado")
        .agg(F.count("*").alias("incidentes"))
        .withColumns(history_cols)
        .filter("grupo_designado IS NOT NULL")
    )
    baseline = F.col("past_total") / F.col("past_days")
    return top(
        team_counts,
        MAX_LISTED_TEAMS,
        [F.desc("incidentes"), "grupo_designado"],
        ["data", "shift"],
    ).select(
        "data",
        shift_name("shift").alias("turno"),
        "grupo_designado",
        "incidentes",
        baseline.alias("media"),
        (F.col("incidentes") - baseline).alias("desvio"),
        excess_traffic_light("incidentes", "past_total", "past_days").alias("cor"),
    )


@with_slicers
def team_shift_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which of each shift's busiest teams exceeded their baseline incident volume.

    Returns at most ten rows per shift. A team's baseline (``media``) is its mean for the same shift over earlier
    days on which that shift had any incidents, so a large team is not flagged for its size alone.
    """
    return compute_team_deviations(read_incidents(spark, data_dir))
