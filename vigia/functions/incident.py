"""Derived incident columns: priority, shift, asset, deadline state and risk band."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigia.domain import (
    CLOSED_STATUSES,
    DEADLINE_HOURS,
    HIGH_PRIORITY,
    SEED,
    SELF_CLOSED,
    SHORT_PRIORITIES,
)
from vigia.functions.calendar import shift_code, shift_name
from vigia.functions.expressions import (
    ColumnOrName,
    as_column,
    bucketize,
    built_once,
    lookup,
)
from vigia.functions.strings import contains_ignore_case, equals_ignore_case, fold

# Priority aliases, in order of match precedence.
PRIORITY_KEYS = {
    "1": "P1",
    "2": "P2",
    "3": "P3",
    "4": "P4",
    "5": "P5",
    "critica": "P1",
    "alta": "P2",
    "media": "P3",
    "baixa": "P4",
    "muito baixa": "P5",
}

# Placeholder values that exports use for a missing asset.
ITEM_PLACEHOLDERS = ("", "NAN", "NONE", "NULL", "<NA>", "-", "SEM_IC", "SEM IC")

# Placeholder values that exports use for a missing parent, product or team.
NAME_PLACEHOLDERS = (
    "",
    "nan",
    "none",
    "<na>",
    "null",
    "-",
    "sem_produto",
    "sem produto",
    "sem_grupo",
    "nao informado",
    "não informado",
)

# Lower bound of each risk band, in percent, for the dashboards and the model exports.
DASHBOARD_RISK_BANDS = {"Crítico": 90, "Alto": 75, "Médio": 60}
MODEL_RISK_BANDS = {"ALTO": 70, "MEDIO": 30}

DEADLINE_STATES = {
    "estourado": "Prazo estourado",
    "perto": "≥75% do prazo",
    "dentro": "Dentro do prazo",
    "sem_prazo": "Sem prazo definido",
}


def is_eligible() -> Column:
    """Check whether the incident counts towards the deadline KPI."""
    return F.col("entrou_kpi") == "SIM"


def is_closed() -> Column:
    return F.col("status").isin(*CLOSED_STATUSES)


def is_self_closed() -> Column:
    """Check whether the alert auto-resolved. Any other status, including null, counts as manually handled."""
    return F.col("status").eqNullSafe(SELF_CLOSED)


def is_high_priority() -> Column:
    return F.col("prioridade").eqNullSafe(HIGH_PRIORITY)


def is_noise(regime: ColumnOrName) -> Column:
    """Check whether the regime name indicates automated noise, which needs no staffing."""
    return contains_ignore_case(regime, ["ruído", "ruido"])


def probe_alert_flag() -> Column:
    """Return 1 for application probe alerts, else 0. Their daily share is a strong predictor for the following days."""
    return (
        contains_ignore_case("descricao_resumida", ["Application Monitoring"])
        .eqNullSafe(True)
        .cast("int")
    )


def opening_day() -> Column:
    """Return the date of ``aberto``, aliased as ``data``."""
    return F.to_date("aberto").alias("data")


@built_once
def opening_shift() -> Column:
    """Return the shift name for ``aberto``, with a fallback label for null timestamps."""
    return F.coalesce(shift_name(shift_code("aberto")), F.lit("Sem horário"))


@built_once
def short_priority() -> Column:
    """Normalise ``prioridade`` to P1-P5. Unrecognised values are only trimmed, and null becomes '-'.

    Standard labels short-circuit on the first lookup, so only non-standard values incur the slower fallbacks.
    """
    normalised = fold("prioridade")
    priority_map = F.map_from_arrays(
        F.lit(list(PRIORITY_KEYS)), F.lit(list(PRIORITY_KEYS.values()))
    )
    # The non-capturing group advances to the highest-precedence key present; the capturing group extracts it.
    prefix_pattern = "|".join(f".*(?={key})" for key in PRIORITY_KEYS)
    return F.coalesce(
        lookup("prioridade", dict(zip(DEADLINE_HOURS, SHORT_PRIORITIES))),
        priority_map[F.trim(F.substring_index(normalised, "-", 1))],
        priority_map[
            F.regexp_extract(
                normalised, f"(?s)^(?:{prefix_pattern})({'|'.join(PRIORITY_KEYS)})", 1
            )
        ],
        F.trim("prioridade"),
        F.lit("-"),
    )


@built_once
def deadline_hours() -> Column:
    """Return the deadline in hours for a standard ``prioridade`` label; null for any other label."""
    return lookup("prioridade", DEADLINE_HOURS)


@built_once
def short_deadline_hours() -> Column:
    """Return the deadline in hours for the short priority code in ``prio``."""
    return lookup("prio", dict(zip(SHORT_PRIORITIES, DEADLINE_HOURS.values())))


def deadline_state(elapsed_pct: ColumnOrName) -> Column:
    """Map the elapsed percentage of the deadline to one of ``DEADLINE_STATES``."""
    elapsed = as_column(elapsed_pct)
    return (
        F.when(elapsed.isNull(), DEADLINE_STATES["sem_prazo"])
        .when(elapsed >= 100, DEADLINE_STATES["estourado"])
        .when(elapsed >= 75, DEADLINE_STATES["perto"])
        .otherwise(DEADLINE_STATES["dentro"])
    )


def is_not_placeholder(text: ColumnOrName, placeholders: tuple[str, ...]) -> Column:
    """Check that ``text`` is not in ``placeholders``, ignoring case. Null input returns null."""
    return ~equals_ignore_case(text, placeholders)


def dashboard_risk_band(score: ColumnOrName, scale: int = 1) -> Column:
    """Return the dashboard risk band for a score between 0 and ``scale``."""
    return bucketize(score, _rescale_thresholds(DASHBOARD_RISK_BANDS, scale), "Baixo")


def model_risk_band(score: ColumnOrName, scale: int = 1) -> Column:
    """Return the coarser risk band used in the model exports."""
    return bucketize(score, _rescale_thresholds(MODEL_RISK_BANDS, scale), "BAIXO")


def _rescale_thresholds(thresholds: dict[str, int], scale: int) -> dict[str, float]:
    return {name: threshold * scale / 100 for name, threshold in thresholds.items()}


def deterministic_random(salt: str) -> Column:
    """Return a pseudorandom number per incident and ``salt`` that is stable across reruns and retries."""
    return F.xxhash64(F.lit(SEED), F.lit(salt), "numero")


def random_bucket(salt: str, num_buckets: int) -> Column:
    """Assign each incident a deterministic hash bucket from 0 to ``num_buckets - 1``."""
    return F.pmod(deterministic_random(salt), F.lit(num_buckets)).cast("int")


def holdout() -> Column:
    """Assign incidents to a deterministic 80/20 train ('treino') and test ('teste') split."""
    return F.when(random_bucket("holdout", 5) == 0, "teste").otherwise("treino")
