"""Data profiling: missing values, duplicate rows, value frequencies and correlations."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigia.functions.expressions import alias_columns, or_zero, percent
from vigia.operators.grids import unpivot_dimensions, fill_missing_cells
from vigia.operators.ranking import with_row_number
from vigia.sources.tables import INCIDENT_FIELDS, read_incidents, read_table
from vigia.warehouse.silver import SILVER_FLAGS, read_silver

CATEGORICAL_COLUMNS = [
    "prioridade",
    "produto",
    "categoria",
    "subcategoria",
    "grupo_designado",
    "item_configuracao",
    "codigo_fechamento",
    "solucao",
    "aberto_por",
    "status",
    "entrou_kpi",
    "kpi_violado_texto",
]

# Raw columns whose nulls are filled in the silver layer, and the dimensions that may explain those nulls.
FILLED_COLUMNS = [
    "produto",
    "categoria",
    "subcategoria",
    "item_configuracao",
    "resolvido",
    "codigo_fechamento",
    "solucao",
    "kpi_violado",
]
MISSING_VALUE_DIMENSIONS = ["aberto_por", "status", "entrou_kpi"]

_VARIABLE_PAIR_COLUMNS = ["variavel_a", "variavel_b"]


def _count_distinct_values(df: DataFrame) -> DataFrame:
    """Return each column's non-null count (``filled``) and exact distinct count (``distintos``).

    Columns of the same type are unpivoted together, so each is scanned once and none is cast to string.
    """
    counts_by_type = [
        df.unpivot(
            [],
            [name for name, col_type in df.dtypes if col_type == dtype],
            "coluna",
            "value",
        )
        .filter("value IS NOT NULL")
        .groupBy("coluna", "value")
        .count()
        .drop("value")
        for dtype in sorted({dtype for _, dtype in df.dtypes})
    ]
    value_counts = reduce(DataFrame.union, counts_by_type)
    counts = value_counts.groupBy("coluna").agg(
        F.sum("count").alias("filled"), F.count("*").alias("distintos")
    )
    return fill_missing_cells(counts, [], "coluna", F.lit(df.columns))


def profile_columns(
    df: DataFrame, table_name: str, has_unique_key: bool = False
) -> DataFrame:
    """Count nulls, distinct values and duplicate rows. ``has_unique_key`` skips the full-row duplicate check."""
    row_counts = (
        df.select(F.lit(1).alias("count"))
        if has_unique_key
        else df.groupBy(df.columns).count()
    )
    table_stats = {
        "linhas": or_zero(F.sum("count")),
        "repetidas": or_zero(F.sum(F.col("count") - 1)),
    }
    profile = _count_distinct_values(df).withColumn(
        "size", row_counts.agg(F.struct(*alias_columns(table_stats))).scalar()
    )
    null_count = F.col("size.linhas") - F.col("filled")
    null_stats = {"nulos": null_count, "nulos_pct": percent(null_count, "size.linhas")}
    return profile.select(
        F.lit(table_name).alias("tabela"),
        "coluna",
        "size.*",
        *alias_columns(null_stats),
        "distintos"
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw export and the feed before cleaning, to detect data drift.

    Returns one row per table and incident field with its null count and exact distinct count, plus the
    table's total and duplicate row counts.
    """
    export = read_incidents(spark, data_dir).select(*INCIDENT_FIELDS)
    feed = read_table(spark, data_dir, "incident_feed").select(*INCIDENT_FIELDS)
    return profile_columns(export, "incidents", has_unique_key=True).union(
        profile_columns(feed, "incident_feed")
    )


def count_missing_by_dimension(incidents: DataFrame) -> DataFrame:
    """Count nulls per dimension value, pre-aggregating by all dimensions so that only the counts are unpivoted."""
    null_counts = {name: F.count_if(F.isnull(name)) for name in FILLED_COLUMNS}
    combinations = incidents.groupBy(MISSING_VALUE_DIMENSIONS).agg(
        F.count("*").alias("count"), *alias_columns(null_counts)
    )
    return (
        unpivot_dimensions(
            combinations, MISSING_VALUE_DIMENSIONS, "count", *null_counts
        )
        .unpivot(["dimensao", "valor", "count"], FILLED_COLUMNS, "coluna", "missing")
        .groupBy("coluna", "dimensao", "valor")
        .agg(F.sum("count").alias("incidentes"), F.sum("missing").alias("nulos"))
        .withColumn("nulos_pct", percent("nulos", "incidentes"))
    )


def missing_value_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down nulls in the raw export to check that the silver layer's imputation rules still hold.

    For example, silver assumes a product is usually missing because monitoring opened the ticket. Returns the null
    percentage per filled column and per origin, status or eligibility value (``dimensao``, ``valor``).
    """
    return count_missing_by_dimension(read_incidents(spark, data_dir))


def compute_value_frequencies(silver: DataFrame) -> DataFrame:
    """Count and rank each column's values, avoiding a per-column window because there can be millions of assets."""
    counts = (
        unpivot_dimensions(silver, CATEGORICAL_COLUMNS, "tem_resolucao")
        .groupBy(F.col("dimensao").alias("coluna"), "valor")
        .agg(F.count("*").alias("incidentes"), F.sum("tem_resolucao").alias("resolved"))
    )
    ranked = with_row_number(counts, [F.desc("incidentes"), "valor"], ["coluna"])
    totals = ranked.groupBy("coluna").agg(F.sum("incidentes").alias("total"))
    pct_cols = {
        "pct": percent("incidentes", "total"),
        "resolucao_pct": percent("resolved", "incidentes"),
    }
    return ranked.join(F.broadcast(totals), "coluna").select(
        "coluna", "valor", "incidentes", *alias_columns(pct_cols), "posicao"
    )


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts for the silver table's categorical columns, for rankings and filter options.

    Returns one row per column and value, with its relative frequency, its rank, and the percentage of its
    incidents that were resolved manually (``resolucao_pct``).
    """
    return compute_value_frequencies(read_silver(spark, data_dir))


def _compute_group_moments(
    df: DataFrame, flags: Sequence[str], measures: tuple[str, str]
) -> DataFrame:
    """Group by flag values and by which measures are null, and return each group's size and per-variable moments."""
    flag_moments = [
        {
            "name": F.lit(name),
            **dict.fromkeys(["mean", "low", "high"], F.col(name)),
            "variance": F.lit(0.0),
        }
        for name in flags
    ]
    measure_moments = [
        {
            "name": F.lit(name),
            "mean": F.avg(name),
            "low": F.min(name),
            "high": F.max(name),
            "variance": F.var_pop(name),
        }
        for name in measures
    ]
    variables = F.array(
        *(
            F.struct(*alias_columns(moments))
            for moments in flag_moments + measure_moments
        )
    )
    # Append an all-null row so every pair appears even for empty input. It does not affect any pair's statistics.
    padded = df.unionByName(
        df.sparkSession.range(1, numPartitions=1).select(), allowMissingColumns=True
    )
    return padded.groupBy(*flags, *map(F.isnull, measures)).agg(
        F.count("*").alias("size"),
        F.covar_pop(*measures).alias("covariance"),
        variables.alias("variables"),
    )


def _offset(variable: Column) -> Column:
    """Return the group mean minus the overall mean of rows where both variables of the pair are non-null."""
    pair_window = Window.partitionBy(_VARIABLE_PAIR_COLUMNS)
    return variable["mean"] - F.sum(F.col("size") * variable["mean"]).over(
        pair_window
    ) / F.sum("size").over(pair_window)


def _root_sum_squared_deviations(variable: Column, offset: Column) -> Column:
    """Return an aggregate for the square root of a variable's sum of squared deviations; null if it is constant."""
    size = F.col("size")
    has_variance = F.min(F.when(size > 0, variable["low"])) < F.max(
        F.when(size > 0, variable["high"])
    )
    return F.when(
        has_variance, F.sqrt(F.sum(size * (variable["variance"] + offset**2)))
    )


def compute_correlations(
    df: DataFrame, flags: Sequence[str], measures: tuple[str, str]
) -> DataFrame:
    """Compute the Pearson correlation for each pair of variables, over the rows where both are non-null.

    Flag combinations have low cardinality, so rows are aggregated into a few groups in one pass. Each covariance
    is then the sum of the within-group and between-group covariances.
    """
    a, b, size, offset_a, offset_b = map(
        F.col, ["a", "b", "size", "offset_a", "offset_b"]
    )
    within_group_cov = F.when(
        F.least(a["variance"], b["variance"]) > 0, F.col("covariance")
    ).otherwise(0)
    co_moment = F.sum(size * (within_group_cov + offset_a * offset_b))
    coefficient = F.try_divide(
        co_moment,
        _root_sum_squared_deviations(a, offset_a)
        * _root_sum_squared_deviations(b, offset_b),
    )
    return (
        _compute_group_moments(df, flags, measures)
        .withColumn("a", F.explode("variables"))
        .withColumn("b", F.explode("variables"))
        .filter("a.name < b.name")
        .withColumns({"variavel_a": a["name"], "variavel_b": b["name"]})
        .withColumn("size", F.when(a["mean"].isNotNull() & b["mean"].isNotNull(), size))
        .withColumns({"offset_a": _offset(a), "offset_b": _offset(b)})
        .groupBy(_VARIABLE_PAIR_COLUMNS)
        .agg(or_zero(F.sum(size)).alias("n"), coefficient.alias("correlacao"))
    )


def numeric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of duration and the silver flags, to find redundant features or target leakage.

    Returns one row per pair among the nine flags, the duration and its logarithm. The coefficient is null if either
    variable is constant.
    """
    log_duration = F.when(F.col("duracao") >= 0, F.log1p("duracao"))
    variables = read_silver(spark, data_dir).select(
        "duracao", log_duration.alias("duracao_log"), *SILVER_FLAGS
    )
    return compute_correlations(variables, SILVER_FLAGS, ("duracao", "duracao_log"))
