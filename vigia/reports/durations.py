"""Incident duration statistics and duration prediction accuracy."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.domain import PRIORITIES
from vigia.functions.calendar import month_start
from vigia.functions.expressions import (
    first_match,
    alias_columns,
    percent_where,
    sum_where,
)
from vigia.functions.incident import deterministic_random
from vigia.operators.quantiles import exact_quantiles
from vigia.session import checkpoint
from vigia.sources.logs import read_predicted_durations
from vigia.sources.tables import read_incidents

BUCKET_BOUNDARIES_HOURS = (0.25, 1, 4, 12, 24, 72)
PERCENTILES = {
    "p25": 0.25,
    "p50": 0.5,
    "p75": 0.75,
    "p90": 0.9,
    "p95": 0.95,
    "p99": 0.99,
}
APPROX_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
HISTOGRAM_BINS = 20
SAMPLE_SIZE = 4000

# Approximate percentiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2000


def _duration_bucket(seconds_col: str) -> Column:
    cases = (
        (F.col(seconds_col) < round(3600 * bound), index)
        for index, bound in enumerate(BUCKET_BOUNDARIES_HOURS)
    )
    return first_match(cases, len(BUCKET_BOUNDARIES_HOURS))


def build_duration_pairs(incidents: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return each incident's actual and predicted seconds, actual bucket (``faixa``) and bucket error (``off``)."""
    actual = _duration_bucket("duracao")
    predicted = _duration_bucket("duracao_prevista")
    pairs = incidents.join(predictions, "numero").filter(
        "duracao >= 0 AND duracao_prevista >= 0"
    )
    return pairs.select(
        "numero",
        "duracao",
        "duracao_prevista",
        actual.alias("faixa"),
        (predicted - actual).alias("off"),
    )


def read_duration_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_duration_pairs(
        read_incidents(spark, data_dir), read_predicted_durations(spark, data_dir)
    )


def _median_hours(bucketed: DataFrame) -> DataFrame:
    seconds = {
        "mediana_real_h": F.col("duracao").cast("double"),
        "mediana_prevista_h": F.col("duracao_prevista"),
        "erro_mediano_h": F.abs(F.col("duracao_prevista") - F.col("duracao")),
    }
    observations = bucketed.select("faixa", *alias_columns(seconds)).unpivot(
        "faixa", None, "measure", "seconds"
    )
    medians = exact_quantiles(
        observations, ["faixa", "measure"], "seconds", {"median": 0.5}
    )
    hours = {
        name: F.max(F.when(F.col("measure") == name, F.col("median"))) / 3600
        for name in seconds
    }
    return medians.groupBy("faixa").agg(*alias_columns(hours))


def compute_bucket_accuracy(pairs: DataFrame) -> DataFrame:
    """Compute ``duration_bucket_accuracy`` from the output of ``build_duration_pairs``."""
    bucketed = checkpoint(pairs.drop("numero")).withColumn(
        "faixa", F.explode(F.array(F.lit(-1), "faixa"))
    )
    accuracy = bucketed.groupBy("faixa").agg(
        F.count("*").alias("n"),
        percent_where(F.col("off") == 0).alias("pct_certa"),
        percent_where(F.abs("off") == 1).alias("pct_errou_1"),
        percent_where(F.abs("off") >= 2).alias("pct_errou_2"),
        percent_where(F.col("off") < 0).alias("pct_subestimado"),
    )
    return accuracy.join(F.broadcast(_median_hours(bucketed)), "faixa")


def duration_bucket_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often predicted durations fall in the correct bucket or are underestimated.

    Planning only needs the order of magnitude, so durations are grouped into seven buckets, from under 15 minutes
    to over three days. Returns one row per actual bucket (``faixa``; -1 for all) with the percentage of predictions
    that are correct, off by one bucket, off by more and too low, plus the median actual, predicted and error hours.
    """
    return compute_bucket_accuracy(read_duration_pairs(spark, data_dir))


def sample_duration_pairs(pairs: DataFrame, size: int) -> DataFrame:
    """Return the ``size`` pairs with the lowest deterministic random keys. Each task emits at most ``size`` rows."""
    sample = pairs.orderBy(deterministic_random("scatter"), "numero").limit(size)
    return sample.selectExpr(
        "numero", "duracao / 3600 AS real_h", "duracao_prevista / 3600 AS previsto_h"
    )


def duration_scatter_sample(
    spark: SparkSession, data_dir: str, size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return a uniform sample of actual and predicted hours, small enough for a scatter plot.

    Sampling depends only on the ticket numbers, so the plot is reproducible across runs.
    """
    return sample_duration_pairs(read_duration_pairs(spark, data_dir), size)


def _distribution_aggregates() -> list[Column]:
    """Return aggregate expressions over duration counts joined with their group's percentiles."""
    duration = F.col("duracao")
    count = F.col("count")
    n = F.sum("count")
    # Center on the median to keep the variance numerically stable when durations are large and close together.
    centered = duration - F.col("p50")
    sum_of_squares = F.greatest(
        F.sum(count * centered**2) - F.sum(count * centered) ** 2 / n, F.lit(0)
    )
    iqr_margin = 1.5 * (F.col("p75") - F.col("p25"))
    return [
        n.alias("n"),
        (F.sum(count * duration.cast("double")) / n).alias("media"),
        F.sqrt(F.try_divide(sum_of_squares, n - 1)).alias("desvio"),
        F.min(duration).alias("minimo"),
        *(F.max(name).alias(name) for name in PERCENTILES),
        F.max(duration).alias("maximo"),
        F.min(F.when(duration >= F.col("p25") - iqr_margin, duration)).alias(
            "bigode_inf"
        ),
        F.max(F.when(duration <= F.col("p75") + iqr_margin, duration)).alias(
            "bigode_sup"
        ),
        F.array(
            *(
                sum_where(F.col("bin") == index, count)
                for index in range(HISTOGRAM_BINS)
            )
        ).alias("histograma"),
    ]


def compute_distribution(incidents: DataFrame) -> DataFrame:
    """Compute duration statistics from counts per priority and duration, scanning the incidents only once."""
    standard_priority = F.when(
        F.col("prioridade").isin(*PRIORITIES), F.col("prioridade")
    )
    counts = checkpoint(
        incidents.filter("duracao > 0")
        .groupBy(standard_priority.alias("grupo"), "duracao")
        .count()
    )
    grouped = counts.withColumn(
        "grupo", F.explode(F.array(F.lit("Todas"), "grupo"))
    ).filter("grupo IS NOT NULL")
    percentiles = exact_quantiles(
        grouped, ["grupo"], "duracao", PERCENTILES, weight="count"
    )
    return (
        grouped.join(F.broadcast(percentiles), "grupo")
        .withColumn(
            "bin", F.least(F.floor(F.log1p("duracao")), F.lit(HISTOGRAM_BINS - 1))
        )
        .groupBy("grupo")
        .agg(*_distribution_aggregates())
    )


def duration_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics for the long-tailed durations, per standard priority and overall ('Todas').

    Returns the mean, standard deviation, min, max, percentiles and box plot whiskers of positive durations, in seconds.
    Entry i of ``histograma`` counts the durations whose ln(1 + duration) lies between i and i + 1.
    """
    return compute_distribution(read_incidents(spark, data_dir))


def compute_approx_percentiles(incidents: DataFrame) -> DataFrame:
    """Estimate percentiles with map-side sketches, so large teams do not skew the shuffle."""
    sketch = F.percentile_approx(
        "duracao", list(APPROX_PERCENTILES.values()), SKETCH_ACCURACY
    )
    month = F.coalesce(F.date_format("month", "yyyy-MM"), F.lit("todos"))
    estimates = [
        F.col("found")[index].alias(name)
        for index, name in enumerate(APPROX_PERCENTILES)
    ]
    return (
        incidents.filter(
            "grupo_designado IS NOT NULL AND aberto IS NOT NULL AND duracao > 0"
        )
        .withColumn("month", F.explode(F.array(month_start("aberto"), F.lit(None))))
        .groupBy("grupo_designado", "month")
        .agg(F.count("*").alias("n"), sketch.alias("found"))
        .select("grupo_designado", month.alias("mes"), "n", *estimates)
    )


def duration_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail durations per team and month, in one pass over the full history.

    Returns one row per team and opening month, and one per team for all months ('todos'), in seconds. Each estimate
    is an observed duration with a rank error of at most 0.05% of the group size.
    """
    return compute_approx_percentiles(read_incidents(spark, data_dir))
