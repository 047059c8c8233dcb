"""Reports on published risk scores: normalisation, work queue, team and product exposure, and model evaluation."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.functions.expressions import first_match, is_finite, alias_columns, percent
from vigia.functions.incident import (
    NAME_PLACEHOLDERS,
    dashboard_risk_band,
    is_eligible,
    model_risk_band,
    is_not_placeholder,
)
from vigia.functions.strings import parse_brazilian_number, format_brazilian_number
from vigia.operators.grids import unpivot_dimensions, fill_missing_cells
from vigia.operators.joins import broadcast_if_small
from vigia.operators.metrics import compute_classification_metrics
from vigia.operators.quantiles import exact_quantiles
from vigia.operators.ranking import global_window, with_row_number, with_running_sums
from vigia.reports.base import read_base
from vigia.reports.slicers import with_slicers
from vigia.session import checkpoint
from vigia.sources.logs import read_risk_scores
from vigia.sources.tables import read_table
from vigia.warehouse.silver import read_silver

ALERT_THRESHOLDS_PCT = (20, 30, 40, 75)
CALIBRATION_CUTS_PCT = (0, 10, 25, 50, 75, 90, 100)
CURVE_POINTS = 200
HISTOGRAM_STEP_PCT = 5

# A load is treated as fractions rather than percentages if more than this share of its values is at most 1.
FRACTION_SHARE_PCT = 90

_BAND_COLUMNS = {
    "critico": "Crítico",
    "alto": "Alto",
    "medio": "Médio",
    "baixo": "Baixo",
}


def risk_sort_order() -> list[Column]:
    return [F.desc("probabilidade"), F.asc("numero")]


def normalise_scores(risk_log: DataFrame) -> DataFrame:
    """Compute ``risk_score_normalise`` from risk log rows, which may contain duplicates."""
    parsed_value = parse_brazilian_number("probabilidade_texto")
    value = F.when(is_finite("probabilidade"), F.col("probabilidade")).otherwise(
        parsed_value
    )
    scores = checkpoint(
        risk_log.select("seq", "dt_carga", value.alias("value")).distinct()
    )
    is_fraction_scale = 100 * F.count_if(
        F.col("value") <= 1
    ) > FRACTION_SHARE_PCT * F.count("value")
    scales = scores.groupBy("dt_carga").agg(
        F.when(is_fraction_scale, 100).otherwise(1).alias("scale")
    )
    pct = F.col("value") * F.col("scale")
    # Round so that floating-point error from scaling cannot push a boundary score into the band below.
    rounded_pct = F.round(pct, 6)
    return scores.join(broadcast_if_small(scales), "dt_carga").select(
        "seq",
        pct.alias("pct"),
        dashboard_risk_band(rounded_pct, scale=100).alias("faixa"),
        model_risk_band(rounded_pct, scale=100).alias("risco"),
        F.concat(format_brazilian_number(F.round(rounded_pct, 1), 1), F.lit("%")).alias(
            "exibido"
        ),
    )


def risk_score_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise all logged risk scores to percentages and assign dashboard and model risk bands.

    Loads contain numbers or Brazilian-formatted strings ('12,5%'), as fractions or percentages. The scale is
    inferred per load rather than per value, so a true 0.5% is not read as 50%. Returns one row per logged score
    with the dashboard band (``faixa``), the model band (``risco``) and the display string.
    """
    return normalise_scores(read_table(spark, data_dir, "risk_log"))


def build_score_histogram(scores: DataFrame) -> DataFrame:
    """Build ``risk_score_histogram`` from ``probabilidade`` values between 0 and 1."""
    bin_width = HISTOGRAM_STEP_PCT
    last_bin_start = F.lit(100 - bin_width)
    rounded_pct = F.round(100 * F.col("probabilidade"), 6)
    bin_start = F.least(
        bin_width * F.floor(rounded_pct / bin_width), last_bin_start
    ).cast("int")
    counts = scores.groupBy(bin_start.alias("de_pct")).agg(
        F.count("*").alias("incidentes")
    )
    return fill_missing_cells(
        counts, [], "de_pct", F.sequence(F.lit(0), last_bin_start, F.lit(bin_width))
    ).select(
        "de_pct",
        (F.col("de_pct") + bin_width).alias("ate_pct"),
        "incidentes",
        percent("incidentes", F.sum("incidentes").over(global_window())).alias("pct"),
    )


@with_slicers
def risk_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of current scores, to detect model drift before outcomes are known.

    Returns twenty equal-width bins [``de_pct``, ``ate_pct``), including empty ones. The last bin includes 100%.
    """
    return build_score_histogram(read_risk_scores(spark, data_dir))


def build_work_queue(base: DataFrame, scores: DataFrame) -> DataFrame:
    """Build ``risk_work_queue``, ranking scores before the join to keep incident details out of the sort."""
    detail_columns = ["prio", "grupo_designado", "produto", "aberto", "turno"]
    queue = with_row_number(scores, risk_sort_order()).join(
        base.select("numero", *detail_columns), "numero", "left"
    )
    risk_columns = {
        "pct": 100 * F.col("probabilidade"),
        "faixa": dashboard_risk_band("probabilidade"),
    }
    return queue.select(
        "numero", "posicao", *alias_columns(risk_columns), *detail_columns
    )


@with_slicers
def risk_work_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all scored tickets into a work queue, highest risk first.

    Each row has the risk band, priority, team, product and opening time. Tickets not yet in the incident export
    keep their rank, with null incident details.
    """
    return build_work_queue(
        read_base(spark, data_dir), read_risk_scores(spark, data_dir)
    )


def compute_risk_exposure(base: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute ``risk_exposure`` from ``with_dashboard_columns`` rows and their current scores."""
    scored = base.join(
        scores.withColumn("faixa", dashboard_risk_band("probabilidade")),
        "numero",
        "left",
    )
    dimensions = ["grupo_designado", "produto", "categoria", "prio"]
    exposure = (
        unpivot_dimensions(scored, dimensions, "kpi_violado", "probabilidade", "faixa")
        .groupBy("dimensao", "valor")
        .agg(
            F.count("*").alias("incidentes"),
            F.sum("kpi_violado").alias("violacoes"),
            F.count("probabilidade").alias("pontuados"),
            (100 * F.avg("probabilidade")).alias("risco_medio_pct"),
            *(
                F.count_if(F.col("faixa") == label).alias(name)
                for name, label in _BAND_COLUMNS.items()
            ),
        )
    )
    sort_order = [F.desc(F.col("critico") + F.col("alto")), F.desc("medio"), "valor"]
    return with_row_number(exposure, sort_order, ["dimensao"])


@with_slicers
def risk_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams, products, categories and priorities by predicted risk, alongside their actual violations.

    Returns one row per dimension and value with incident and violation counts, mean score and counts per risk band.
    Ranking uses the number of critical and high scores, so a few risky tickets do not outrank many.
    """
    return compute_risk_exposure(
        read_base(spark, data_dir), read_risk_scores(spark, data_dir)
    )


def compute_volume_risk_quadrants(silver: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute ``product_risk_quadrants`` from silver rows and their current scores."""
    products = checkpoint(
        silver.join(scores, "numero", "left")
        .groupBy(F.trim("produto").alias("produto"))
        .agg(
            F.count("*").alias("incidentes"),
            F.count("probabilidade").alias("pontuados"),
            F.round(100 * F.avg("probabilidade"), 6).alias("risco_medio_pct"),
        )
        .filter("pontuados > 0")
    ).filter(is_not_placeholder("produto", NAME_PLACEHOLDERS))
    is_high_volume, is_high_risk = (
        F.col(measure)
        > exact_quantiles(products, [], measure, {"median": 0.5}).scalar()
        for measure in ("incidentes", "risco_medio_pct")
    )
    rules = [
        (is_high_volume & is_high_risk, "Priorizar"),
        (is_high_risk, "Vigiar"),
        (is_high_volume, "Automatizar"),
    ]
    return products.withColumn("quadrante", first_match(rules, "Manter"))


@with_slicers
def product_risk_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each scored product to an action quadrant by incident volume and mean risk.

    Products above the median on both are 'Priorizar', on risk only 'Vigiar', on volume only 'Automatizar', and on
    neither 'Manter'. Product names are trimmed, and placeholders such as '-' are excluded.
    """
    return compute_volume_risk_quadrants(
        read_silver(spark, data_dir), read_risk_scores(spark, data_dir)
    )


def read_scored_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``numero``, ``probabilidade`` and the label ``real`` for every scored, OLA-eligible incident."""
    outcomes = (
        read_silver(spark, data_dir)
        .filter(is_eligible())
        .selectExpr("numero", "kpi_violado AS real")
    )
    return outcomes.join(read_risk_scores(spark, data_dir), "numero")


@with_slicers
def risk_score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the published scores against actual violations, to help choose an alert threshold.

    Returns one row per threshold with its confusion matrix, accuracy, precision and recall. The violation rate,
    Brier score and exact AUC are threshold-independent and repeat in every row.
    """
    return compute_classification_metrics(
        read_scored_outcomes(spark, data_dir), ALERT_THRESHOLDS_PCT
    )


def compute_calibration(outcomes: DataFrame) -> DataFrame:
    """Compute ``risk_calibration`` from ``probabilidade`` and the label ``real``."""
    score = F.col("probabilidade")
    score_bin = first_match(
        (score <= high / 100, f"{low}-{high}%")
        for low, high in pairwise(CALIBRATION_CUTS_PCT)
    )
    return outcomes.groupBy(score_bin.alias("faixa")).agg(
        F.count("*").alias("n"),
        F.sum("real").alias("violacoes"),
        percent(F.sum("real"), F.count("*")).alias("taxa_pct"),
        (100 * F.avg(score)).alias("previsto_pct"),
    )


@with_slicers
def risk_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the observed deadline violation rate for each score bin.

    Scores can be interpreted as probabilities only if the observed rate (``taxa_pct``) is close to the mean score
    (``previsto_pct``). A score on a bin boundary falls in the lower bin.
    """
    return compute_calibration(read_scored_outcomes(spark, data_dir))


def compute_gain_curve(
    outcomes: DataFrame, num_points: int = CURVE_POINTS
) -> DataFrame:
    """Compute ``risk_gain_curve`` from ``numero``, ``probabilidade`` and the label ``real``."""
    queue = with_running_sums(
        outcomes, risk_sort_order(), posicao=F.lit(1), capturadas=F.col("real")
    )
    totals = queue.agg(
        F.struct(F.count("*").alias("incidents"), F.sum("real").alias("violations"))
    ).scalar()
    incidents = F.col("total.incidents")
    violations = F.col("total.violations")
    captured = F.col("capturadas")
    reaches_80_pct = (100 * captured >= 80 * violations) & (
        100 * (captured - F.col("real")) < 80 * violations
    )
    is_sample_point = (F.col("posicao") - 1) % F.greatest(
        F.floor(incidents / num_points), F.lit(1)
    ) == 0
    return (
        queue.withColumn("total", totals)
        .filter((violations > 0) & (reaches_80_pct | is_sample_point))
        .select(
            "posicao",
            "numero",
            captured,
            percent("posicao", incidents).alias("fila_pct"),
            percent(captured, violations).alias("captura_pct"),
            reaches_80_pct.alias("alcanca_80"),
        )
    )


@with_slicers
def risk_gain_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cumulative gain curve: the share of violations captured by reviewing the riskiest incidents first.

    Returns about 200 evenly spaced queue positions with the percentage reviewed (``fila_pct``) and the percentage
    of violations captured. The first position to capture 80% is also included, to show the review effort required.
    """
    return compute_gain_curve(read_scored_outcomes(spark, data_dir))
