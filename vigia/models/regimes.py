"""Identify workload types (regimes) by clustering incidents on the attributes known at opening time."""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigia.functions.expressions import with_pushdown_barrier, lookup, or_zero
from vigia.functions.incident import is_high_priority
from vigia.models.attributes import (
    ATTRIBUTES,
    FeatureSpace,
    find_frequent_values,
    with_attributes,
)
from vigia.models.kmeans import fit_kmeans, refine_clusters, with_sparse_vector
from vigia.models.training import for_many_passes
from vigia.operators.clusters import ClusterStats
from vigia.operators.eigenvalues import eigenvalues
from vigia.operators.ranking import with_running_sums
from vigia.session import (
    checkpoint,
    materialize,
    ensure_parallelism,
    run_concurrently,
    create_small_dataframe,
)
from vigia.sources.store import Store
from vigia.warehouse.silver import read_silver

# In order: the largest cluster, the remaining cluster with the larger high-priority share, and the last cluster.
REGIME_NAMES = ("Ruído de monitoramento", "Cauda crítica", "Operação geral")

MODEL_NAME = "modelos/regimes"
CANDIDATE_KS = range(2, 11)
EXPLAINED_VARIANCE_TARGET = 0.9

# Standardisation turns rare values into outliers, on which distance-weighted initialisation would waste centroids.
_INIT_MODE = "random"
RANDOM_STARTS = 4


def build_distinct_points(silver: DataFrame) -> tuple[FeatureSpace, DataFrame]:
    """Return the feature space and its distinct points, with total (``peso``) and high-priority (``altas``) counts.

    ``cluster`` holds a heuristic initial label: alert, manual ticket or high-priority incident.
    """
    frequent_values = find_frequent_values(silver)
    aggregated = checkpoint(
        with_attributes(silver.withColumn("alta", is_high_priority()), frequent_values)
        .groupBy(ATTRIBUTES)
        .agg(F.count("*").alias("peso"), F.count_if("alta").alias("altas"))
    )
    space = FeatureSpace.fit(aggregated, frequent_values)
    initial_label = (
        F.when(is_high_priority(), 2)
        .when(F.col("aberto_por") == "Manual", 1)
        .otherwise(0)
    )
    return space, space.encode(aggregated).withColumn("cluster", initial_label).drop(
        *ATTRIBUTES
    )


def _prepare_kmeans_input(points: DataFrame, space: FeatureSpace) -> DataFrame:
    return for_many_passes(
        with_sparse_vector(points, space.dimensions), ["indices", "valores"]
    )


def _fit_from_initial_labels(
    points: DataFrame, k: int, dimensions: int
) -> ClusterStats | None:
    """Fit the three regimes from the initial labels, since most random starts produce a cluster of rare values."""
    if (
        k == len(REGIME_NAMES)
        and len((stats := refine_clusters(points, dimensions)).sizes) == k
    ):
        return stats
    return None


def _fit_from_random_starts(
    kmeans_input: DataFrame, k: int, dimensions: int
) -> ClusterStats:
    points = kmeans_input.drop("cluster")
    return ClusterStats.of(
        fit_kmeans(points, k, RANDOM_STARTS, _INIT_MODE).transform(points), dimensions
    )


def name_clusters(assignments: DataFrame) -> dict[int, str]:
    """Map cluster IDs to regime names by size and high-priority share, since the IDs are arbitrary."""
    aggregations = [
        F.sum("peso").alias("size"),
        (F.sum("altas") / F.sum("peso")).alias("critical"),
    ]
    profiles = assignments.groupBy("cluster").agg(*aggregations).collect()
    largest, *others = sorted(
        profiles, key=lambda profile: (-profile.size, profile.cluster)
    )
    others.sort(key=lambda profile: (-profile.critical, profile.cluster))
    return {
        profile.cluster: name for profile, name in zip([largest, *others], REGIME_NAMES)
    }


def train_regime_clusters(silver: DataFrame, store: Store) -> None:
    """Fit and save the feature space, centroids and names. The model is empty if no incident has an opening time."""
    space, points = build_distinct_points(silver)
    artifacts, names = {}, {}
    if dimensions := space.dimensions:
        points, k = materialize(points), len(REGIME_NAMES)
        # Only random initialisation depends on row order, so the sort is deferred to that fallback.
        if not (stats := _fit_from_initial_labels(points, k, dimensions)):
            stats = _fit_from_random_starts(
                _prepare_kmeans_input(points, space), k, dimensions
            )
        artifacts = {"centros": stats.to_table(store.spark)}
        names = name_clusters(stats.assign(points))
    space.save(store, MODEL_NAME, artifacts, names=list(names.items()))


def apply_regime_clusters(silver: DataFrame, store: Store) -> DataFrame:
    """Score dated rows with the saved model, returning ``numero``, ``cluster``, ``cluster_nome`` and ``distancia``."""
    if not (names := dict(store.notes(MODEL_NAME)["names"])):
        return silver.selectExpr(
            "numero", "0 AS cluster", "'' AS cluster_nome", "0D AS distancia"
        ).limit(0)
    space = FeatureSpace.load(store, MODEL_NAME)
    stats = ClusterStats.from_table(
        store.spark.read.parquet(f"{store.path(MODEL_NAME)}/centros")
    )
    points = space.encode(
        with_attributes(ensure_parallelism(silver), space.kept).select(
            "numero", *ATTRIBUTES
        )
    )
    cluster_name = lookup("cluster", names).alias("cluster_nome")
    return stats.assign(points).select("numero", "cluster", cluster_name, "distancia")


def cluster_regimes(silver: DataFrame, store: Store) -> DataFrame:
    """Train and save the model, export each incident's regime and report the cluster sizes."""
    train_regime_clusters(silver, store)
    assignments = store.save("previsoes/regimes", apply_regime_clusters(silver, store))
    sizes = assignments.groupBy("cluster", "cluster_nome").agg(
        F.count("*").alias("incidentes")
    )
    run_concurrently(
        store.spark,
        [
            lambda: store.export("previsoes/clusters_incidentes", assignments),
            lambda: store.report("regimes", sizes),
        ],
    )
    return assignments


def regime_clustering(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster incidents into three workload types with k-means, and name each cluster by its profile.

    The largest cluster is monitoring noise; of the other two, the one with the larger high-priority share is
    the critical tail. Returns one row per incident with an opening time: its cluster, the cluster name and its
    distance to the centroid, which is large for outliers.
    """
    return cluster_regimes(read_silver(spark, data_dir), Store(spark, out_dir))


def compare_cluster_counts(silver: DataFrame) -> DataFrame:
    """Compute the ``regime_k_selection`` results for the given silver DataFrame."""
    spark = silver.sparkSession
    space, points = build_distinct_points(silver)
    points = _prepare_kmeans_input(points, space)
    point_count, incident_count = points.agg(
        F.count("*"), or_zero(F.sum("peso"))
    ).first()
    # Every non-constant feature has unit variance.
    total_inertia = float(incident_count * space.varying_axes.count())

    def evaluate_k(k: int) -> tuple:
        fitted = _fit_from_initial_labels(
            points, k, space.dimensions
        ) or _fit_from_random_starts(points, k, space.dimensions)
        assignments = fitted.assign(points)
        stats = ClusterStats.of(assignments, space.dimensions)
        return (
            k,
            incident_count,
            total_inertia,
            stats.inertia,
            stats.separation(assignments)["silhueta"],
        )

    results = run_concurrently(
        spark, [partial(evaluate_k, k) for k in CANDIDATE_KS if k <= point_count]
    )
    metrics = create_small_dataframe(
        spark,
        results,
        "k int, pontos bigint, inercia_total double, inercia double, silhueta double",
    )
    return metrics.withColumn(
        "escolhido", F.row_number().over(Window.orderBy(F.desc("silhueta"), "k")) == 1
    )


def regime_k_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate k-means for k from 2 to 10 to validate the number of regimes.

    Returns one row per k with its inertia, for an elbow plot, and the exact silhouette score over all incidents.
    ``escolhido`` marks the k with the highest silhouette score.
    """
    return compare_cluster_counts(read_silver(spark, data_dir))


def compute_covariance_matrix(points: DataFrame, space: FeatureSpace) -> DataFrame:
    """Compute the population covariance matrix of weighted sparse vectors, with one row per matrix column ``j``.

    Uses a single pass over the pairwise products of each vector's few entries. Only the feature means are collected.
    """
    scaled_mean = F.coalesce(F.try_divide("media", "desvio"), F.lit(0.0))
    means = (
        space.axes.select("indice", scaled_mean.alias("mean"))
        .toArrow()
        .sort_by("indice")["mean"]
        .to_numpy()
    )
    incident_count = points.agg(F.sum("peso")).first()[0]

    def build_covariance_column(cells: pa.Table) -> pa.Table:
        values = -means * means[cells["j"][0].as_py()]
        values[cells["i"].to_numpy()] += cells["total"].to_numpy() / incident_count
        return pa.table({"j": cells["j"][:1], "values": [values]})

    return (
        points.select(
            "peso",
            with_pushdown_barrier(F.arrays_zip("indices", "valores")).alias("entries"),
        )
        .select("*", F.inline("entries").alias("i", "x"))
        .select("*", F.inline("entries").alias("j", "y"))
        .groupBy("i", "j")
        .agg(F.expr("sum(peso * x * y)").alias("total"))
        .groupBy("j")
        .applyInArrow(build_covariance_column, "j int, values array<double>")
    )


def compute_explained_variance(silver: DataFrame) -> DataFrame:
    """Compute the ``regime_pca_variance`` results for the given silver DataFrame."""
    space, points = build_distinct_points(silver)
    if not (total_variance := space.varying_axes.count()):
        return create_small_dataframe(
            silver.sparkSession,
            [],
            "componente int, variancia double, fracao double, acumulada double",
        )
    variance_ratio = F.col("eigenvalue") / total_variance
    variances = eigenvalues(compute_covariance_matrix(points, space), space.dimensions)
    ranked = with_running_sums(
        variances, [F.desc("eigenvalue")], componente=F.lit(1), acumulada=variance_ratio
    )
    return ranked.filter(
        F.col("acumulada") - variance_ratio <= EXPLAINED_VARIANCE_TARGET + 1e-12
    ).select(
        F.col("componente").cast("int"),
        F.col("eigenvalue").alias("variancia"),
        variance_ratio.alias("fracao"),
        "acumulada",
    )


def regime_pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find how many principal components explain 90% of the variance, to assess dimensionality reduction.

    Returns one row per component, largest first, up to the one that exceeds 90%, with its variance, explained variance
    ratio and cumulative ratio. Many rows mean the attributes have little redundancy and are best clustered without PCA.
    """
    return compute_explained_variance(read_silver(spark, data_dir))
