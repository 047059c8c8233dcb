"""Volume pattern reports: monthly trends, weekly seasonality and peak breakdowns."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigia.functions.calendar import month_start
from vigia.functions.expressions import lookup, or_zero, percent, percent_above
from vigia.functions.incident import short_priority
from vigia.operators.grids import unpivot_dimensions, collect_map, fill_missing_cells
from vigia.operators.ranking import top
from vigia.session import checkpoint
from vigia.sources.logs import read_themes
from vigia.sources.tables import read_incidents
from vigia.warehouse.silver import read_silver

TREND_MONTHS = 3
TREND_TOP_N = 6

# Peak dimensions that are reported in full, and those limited to their top N values.
PEAK_UNLIMITED_DIMENSIONS = ["aberto_por", "prioridade"]
PEAK_TOP_N_BY_DIMENSION = {
    "produto": 5,
    "categoria": 5,
    "grupo_designado": 5,
    "descricao_resumida": 10,
}

# Sentinel for all weekdays or all hours in subtotal rows.
SUBTOTAL_KEY = -1


def _monthly_counts(silver: DataFrame, themes: DataFrame) -> DataFrame:
    """Count incidents per month and dimension value.

    The theme join only carries the ticket number and month; the other dimensions need no join.
    """
    incidents = silver.filter("aberto IS NOT NULL").withColumn(
        "mes", month_start("aberto")
    )
    combinations = incidents.groupBy(
        "mes", "grupo_designado", "prioridade", "produto", "categoria"
    ).count()
    is_p2_or_p3 = short_priority().isin("P2", "P3")
    dimensions = {
        "equipe": F.col("grupo_designado"),
        "produto": F.when(is_p2_or_p3, F.col("produto")),
        "categoria": F.when(is_p2_or_p3, F.col("categoria")),
    }
    theme_counts = incidents.join(themes, "numero").groupBy("mes", "tema").count()
    return (
        unpivot_dimensions(combinations, dimensions, "mes", "count")
        .union(
            unpivot_dimensions(
                theme_counts, {"tema": F.col("tema").cast("string")}, "mes", "count"
            )
        )
        .groupBy("dimensao", "valor", "mes")
        .agg(F.sum("count").alias("count"))
    )


def compute_monthly_trend(silver: DataFrame, themes: DataFrame) -> DataFrame:
    """Compute monthly counts and their trailing average per dimension value.

    Each value's counts are collected into a map by month, then expanded to every month in its dimension.
    """
    aggregates = [
        F.sum("count").alias("total"),
        collect_map("mes", "count").alias("per_month"),
    ]
    counts = checkpoint(
        _monthly_counts(silver, themes).groupBy("dimensao", "valor").agg(*aggregates)
    )
    is_unlimited = F.col("dimensao").isin("equipe", "tema")
    top_values = top(
        counts.filter(~is_unlimited),
        TREND_TOP_N,
        [F.desc("total"), "valor"],
        ["dimensao"],
    )
    selected = counts.filter(is_unlimited).union(top_values.drop("posicao"))
    active_months = selected.select(
        "dimensao", F.explode(F.map_keys("per_month")).alias("mes")
    )
    months_by_dimension = active_months.groupBy("dimensao").agg(
        F.collect_set("mes").alias("months")
    )
    window = (
        Window.partitionBy("dimensao", "valor")
        .orderBy("mes")
        .rowsBetween(-TREND_MONTHS, -1)
    )
    trailing_avg = F.when(
        F.count("*").over(window) == TREND_MONTHS, F.avg("incidentes").over(window)
    )
    return (
        selected.join(F.broadcast(months_by_dimension), "dimensao")
        .withColumn("mes", F.explode("months"))
        .select(
            "dimensao",
            "valor",
            "mes",
            or_zero(F.col("per_month")[F.col("mes")]).alias("incidentes"),
        )
        .withColumn("media_anterior", trailing_avg)
        .withColumn("variacao_pct", percent_above("incidentes", "media_anterior"))
    )


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month with the previous three, to detect gradual growth that daily counts hide.

    Returns one row per month and dimension value (``dimensao``, ``valor``), covering all teams, all themes and the
    top six products and categories among P2 and P3 incidents. A month is included if its dimension has incidents in it.
    """
    return compute_monthly_trend(
        read_silver(spark, data_dir), read_themes(spark, data_dir)
    )


def _slot(weekday: Column, hour: Column) -> Column:
    return F.struct(weekday.alias("dia_semana"), hour.alias("hora"))


def _all_slots() -> Column:
    weekdays = F.sequence(F.lit(SUBTOTAL_KEY), F.lit(6))
    hours = F.sequence(F.lit(SUBTOTAL_KEY), F.lit(23))
    return F.flatten(
        F.transform(
            weekdays,
            lambda weekday: F.transform(hours, lambda hour: _slot(weekday, hour)),
        )
    )


def compute_seasonality(incidents: DataFrame) -> DataFrame:
    """Compute ``seasonality_grid``, deriving subtotals from pre-aggregated counts rather than raw incidents."""
    keys = [
        month_start("aberto").alias("month"),
        F.weekday("aberto").alias("weekday"),
        F.hour("aberto").alias("hour"),
    ]
    month_label = F.coalesce(F.date_format("month", "yyyy-MM"), F.lit("todos"))
    counts = (
        incidents.filter("aberto IS NOT NULL")
        .groupBy(*keys)
        .count()
        .cube("month", "weekday", "hour")
        .agg(F.sum("count").alias("incidentes"))
        .fillna(SUBTOTAL_KEY, subset=["weekday", "hour"])
        .select(
            month_label.alias("mes"),
            _slot(F.col("weekday"), F.col("hour")).alias("slot"),
            "incidentes",
        )
    )
    month_window = Window.partitionBy("mes")
    is_subtotal = F.least("dia_semana", "hora") == SUBTOTAL_KEY
    rank_window = month_window.orderBy(
        is_subtotal, F.desc("incidentes"), "dia_semana", "hora"
    )
    metrics = {
        "pct_do_mes": percent("incidentes", F.max("incidentes").over(month_window)),
        "pico": F.row_number().over(rank_window) == 1,
    }
    return (
        fill_missing_cells(counts, ["mes"], "slot", _all_slots())
        .select("mes", "slot.*", "incidentes")
        .withColumns(metrics)
    )


def seasonality_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume by month, weekday and hour, with all subtotals, to plan on-call staffing.

    Returns one row per weekday (Monday is 0) and hour for each month with incidents. Subtotals use 'todos' for all
    months and -1 for all weekdays or hours. ``pico`` flags the month's busiest slot, excluding subtotals.
    """
    return compute_seasonality(read_incidents(spark, data_dir))


def compute_slot_breakdown(
    silver: DataFrame, weekday: int, start_hour: int, end_hour: int
) -> DataFrame:
    """Compute ``peak_slot_drilldown`` from a silver DataFrame. The slot total is counted as an extra dimension."""
    slot_incidents = silver.filter(
        (F.weekday("aberto") == weekday)
        & F.hour("aberto").between(start_hour, end_hour - 1)
    )
    dimensions = {
        name: F.col(name)
        for name in [*PEAK_UNLIMITED_DIMENSIONS, *PEAK_TOP_N_BY_DIMENSION]
    } | {"total": F.lit("")}
    grouped = unpivot_dimensions(slot_incidents, dimensions).groupBy(
        "dimensao", "valor"
    )
    counts = checkpoint(grouped.agg(F.count("*").alias("incidentes")))
    dimension = F.col("dimensao")
    order_by = [F.desc("incidentes"), "valor"]
    rank = F.row_number().over(Window.partitionBy(dimension).orderBy(*order_by))
    unlimited_values = counts.filter(
        dimension.isin(PEAK_UNLIMITED_DIMENSIONS)
    ).withColumn("posicao", rank)
    top_values = top(
        counts.filter(dimension.isin(*PEAK_TOP_N_BY_DIMENSION)),
        max(PEAK_TOP_N_BY_DIMENSION.values()),
        order_by,
        ["dimensao"],
    )
    total = counts.filter(dimension == "total").agg(F.max("incidentes")).scalar()
    selected = unlimited_values.union(
        top_values.filter(
            F.col("posicao") <= lookup(dimension, PEAK_TOP_N_BY_DIMENSION)
        )
    )
    return selected.select(
        "dimensao",
        "valor",
        "posicao",
        "incidentes",
        percent("incidentes", total).alias("pct"),
    )


def peak_slot_drilldown(
    spark: SparkSession,
    data_dir: str,
    weekday: int = 1,
    start_hour: int = 9,
    end_hour: int = 11,
) -> DataFrame:
    """Break down a recurring weekly peak, by default Tuesdays from 09:00 to 11:00.

    A peak dominated by one title or product usually indicates a scheduled job. Returns all origins and priorities
    in the slot, its top five products, categories and teams and its top ten titles, each with its share.
    """
    return compute_slot_breakdown(
        read_silver(spark, data_dir), weekday, start_hour, end_hour
    )
