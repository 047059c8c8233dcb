"""Weighted k-means on sparse vectors, where ``peso`` is the number of identical incidents per point."""

from functools import partial
from itertools import count
from threading import Semaphore

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.domain import SEED
from vigia.operators.clusters import ClusterStats
from vigia.session import run_concurrently

# Limits that guarantee termination. Reaching either raises an error instead of returning an incomplete result.
MAX_ITERATIONS = 5000
MAX_ATTEMPTS = 20

_DEFAULT_INIT_MODE = "k-means||"
_PROBE_POINTS = 2_000

# Limit concurrent fits, since each caches its own copy of the points.
_FIT_SEMAPHORE = Semaphore(6)


class ClusteringError(RuntimeError):
    """K-means failed to converge to the requested number of clusters."""


def with_sparse_vector(points: DataFrame, dimensions: int) -> DataFrame:
    """Add the MLlib sparse vector column ``features``, built from ``indices`` and ``valores``.

    No built-in function creates a sparse vector, but in Arrow it is a plain struct that only needs its type declared.
    """

    @F.arrow_udf(VectorUDT())
    def as_vector(structs: pa.Array) -> pa.Array:
        return structs

    header = [
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(max(dimensions, 1)).alias("size"),
    ]
    return points.withColumn(
        "features",
        as_vector(F.struct(*header, "indices", F.col("valores").alias("values"))),
    )


def _rounded_cost(model: KMeansModel) -> float:
    """Round the training cost to nine significant digits, so float noise never breaks ties between equivalent runs."""
    return float(f"{model.summary.trainingCost:.9g}")


def _has_k_nonempty_clusters(model: KMeansModel, k: int) -> bool:
    """Return whether ``k`` clusters are non-empty. Checking the first rows usually suffices and avoids a full scan."""
    seen_clusters = set(model.summary.cluster.take(_PROBE_POINTS))
    return len(seen_clusters) == k or np.count_nonzero(model.summary.clusterSizes) == k


def fit_kmeans(
    points: DataFrame, k: int, starts: int = 1, init: str = _DEFAULT_INIT_MODE
) -> KMeansModel:
    """Fit ``starts`` models to convergence and return the lowest-cost one. Its prediction column is ``cluster``.

    If that model has an empty cluster, retry with k-means|| initialisation, unless every point lies on a centroid.
    """

    def fit(seed: int) -> KMeansModel:
        params = {
            "initMode": init,
            "maxIter": MAX_ITERATIONS,
            "weightCol": "peso",
            "predictionCol": "cluster",
        }
        with _FIT_SEMAPHORE:
            # The block solver fails when there are fewer distinct points than clusters.
            return KMeans(k=k, seed=seed, solver="row", **params).fit(points)

    seeds = count(SEED)
    for _ in range(MAX_ATTEMPTS):
        models = run_concurrently(
            points.sparkSession, [partial(fit, next(seeds)) for _ in range(starts)]
        )
        best_model = min(models, key=_rounded_cost)
        if best_model.summary.numIter >= MAX_ITERATIONS:
            raise ClusteringError(
                f"K-means did not converge in {MAX_ITERATIONS} iterations."
            )
        if _rounded_cost(best_model) < 1e-9 or _has_k_nonempty_clusters(best_model, k):
            return best_model
        init = _DEFAULT_INIT_MODE
    raise ClusteringError(
        f"Each of {MAX_ATTEMPTS} attempts left one of {k} clusters empty."
    )


def refine_clusters(assignments: DataFrame, dimensions: int) -> ClusterStats:
    """Run k-means to convergence from initial ``cluster`` assignments, which MLlib does not support."""
    stats = ClusterStats.of(assignments, dimensions)
    for _ in range(MAX_ITERATIONS):
        previous, stats = stats, stats.moved(assignments)
        if np.array_equal(previous.sizes, stats.sizes) and np.allclose(
            previous.means, stats.means, rtol=1e-10, atol=0
        ):
            return stats
    raise ClusteringError(f"K-means did not converge in {MAX_ITERATIONS} iterations.")
