"""Single-row summary of overall operations."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.domain import HORIZONS, REFERENCE_DAY
from vigia.functions.expressions import percent, sum_where
from vigia.functions.incident import is_eligible, opening_day
from vigia.operators.grids import collect_in_order
from vigia.operators.ranking import top
from vigia.reports.forecast_accuracy import pct_above_historical_mean, with_actuals
from vigia.reports.slicers import with_slicers
from vigia.sources.logs import read_forecasts
from vigia.warehouse.silver import read_silver

MAX_LISTED_NAMES = 3


def _most_frequent_values(silver: DataFrame, col_name: str) -> Column:
    counts_df = silver.filter(F.isnotnull(col_name)).groupBy(col_name).count()
    return (
        top(counts_df, MAX_LISTED_NAMES, [F.desc("count"), col_name])
        .agg(collect_in_order(col_name))
        .scalar()
    )


def _forecasts_by_horizon(comparison_df: DataFrame, day: date) -> Column:
    """Return a struct with each horizon's overall forecast for ``day``, falling back to its latest forecast."""
    totals_df = comparison_df.filter(
        "tipo = 'total' AND previsto IS NOT NULL"
    ).withColumn("change", pct_above_historical_mean())
    fields = []
    for horizon, days_ahead in HORIZONS.items():
        sort_key = F.when(
            F.col("horizonte") == horizon,
            F.struct(F.col("data_alvo") == day, "data_alvo"),
        )
        fields += [
            F.max_by("data_alvo", sort_key).alias(f"data_d{days_ahead}"),
            F.max_by("previsto", sort_key).alias(f"previsto_d{days_ahead}"),
            F.max_by("change", sort_key).alias(f"vs_media_d{days_ahead}_pct"),
        ]
    return totals_df.agg(F.struct(*fields)).scalar()


def build_briefing(silver: DataFrame, forecasts_df: DataFrame, day: date) -> DataFrame:
    """Build the summary row from the given silver rows and current forecasts. See ``operation_briefing``."""
    daily_df = silver.groupBy(opening_day()).agg(
        F.count("*").alias("count"),
        F.count_if(is_eligible()).alias("eligible"),
        sum_where(is_eligible(), "kpi_violado").alias("late"),
    )
    totals_df = daily_df.agg(
        F.sum("count").alias("incidentes"),
        F.count("data").alias("dias"),
        F.avg(F.when(F.isnotnull("data"), F.col("count"))).alias("media_diaria"),
        F.sum("eligible").alias("elegiveis"),
        F.sum("late").alias("violacoes"),
        percent(F.sum("late"), F.sum("eligible")).alias("violacao_pct"),
    )
    top_values = {
        "equipes": _most_frequent_values(silver, "grupo_designado"),
        "produtos": _most_frequent_values(silver, "produto"),
    }
    return (
        totals_df.fillna(0, subset=["incidentes", "elegiveis", "violacoes"])
        .withColumns(
            top_values
            | {
                "outlook": _forecasts_by_horizon(
                    with_actuals(forecasts_df, silver), day
                )
            }
        )
        .select(*totals_df.columns, *top_values, "outlook.*")
    )


@with_slicers
def operation_briefing(
    spark: SparkSession, data_dir: str, day: date = REFERENCE_DAY
) -> DataFrame:
    """Summarize operations in one row, for use as a report header or as context for an assistant.

    Includes total and mean daily volume, violations among eligible incidents, and the top three teams and products.
    Each horizon adds the overall forecast for ``day`` (or the latest available) and its percentage difference from
    the mean actual volume of earlier forecast dates. Metrics that cannot be computed are null.
    """
    return build_briefing(
        read_silver(spark, data_dir), read_forecasts(spark, data_dir), day
    )
