"""Exact statistics and quality metrics for a small number of k-means clusters of weighted sparse points.

Each point has the arrays ``indices`` and ``valores``, belongs to a ``cluster`` and represents ``peso`` identical
incidents. The mean squared distance from a point to a cluster's members is its squared distance to the centroid
plus the cluster variance, so the overall silhouette score needs neither pairwise distances nor sampling.

Centroids are stored as dense arrays, as they are in the k-means model itself.
"""

import sys
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import astuple, dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.session import create_small_dataframe

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEPARATION_METRICS = ("silhueta", "davies_bouldin", "calinski_harabasz")

# Relative tolerance for zero: distances are differences of large sums, which leave floating-point error.
_EPSILON = 1e-12


class _PointBatch:
    """A batch of sparse points in coordinate (COO) format: row ``owner``, column ``axis`` and value ``x``."""

    def __init__(self, indices: pa.Array, values: pa.Array):
        self.count = len(indices)
        self.owner = np.arange(self.count).repeat(indices.value_lengths())
        self.axis = np.asarray(indices.flatten(), np.intp)
        self.x = np.asarray(values.flatten())
        self.squares = np.bincount(self.owner, self.x * self.x, self.count)

    def squared_distances(self, centroids: np.ndarray) -> np.ndarray:
        """Return squared Euclidean distances, with one row per centroid and one column per point."""
        sq_norms = self.squares + (centroids**2).sum(axis=1)[:, None]
        dot_products = [
            np.bincount(self.owner, self.x * centroid[self.axis], self.count)
            for centroid in centroids
        ]
        sq_dists = sq_norms - 2 * np.array(dot_products)
        return np.where(sq_dists < _EPSILON * sq_norms, 0, sq_dists)

    def fit(
        self, labels: np.ndarray, stats: tuple[np.ndarray, ...]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's distance to its centroid and its silhouette, given the fields of ``ClusterStats``."""
        clusters, sizes, centroids, variances = stats
        row = np.searchsorted(clusters, labels)
        col = np.arange(self.count)
        sq_dists = self.squared_distances(centroids)
        mean_sq_dists = sq_dists + variances[:, None]
        intra = mean_sq_dists[row, col] * sizes[row] / np.maximum(sizes[row] - 1, 1)
        mean_sq_dists[row, col] = np.inf
        inter = mean_sq_dists.min(axis=0)
        scale = np.maximum(intra, inter)
        is_defined = (sizes[row] > 1) & (scale > 0) & np.isfinite(scale)
        return np.sqrt(sq_dists[row, col]), np.divide(
            inter - intra, scale, np.zeros(len(col)), where=is_defined
        )

    def sums(
        self, labels: np.ndarray, weights: np.ndarray, dimensions: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Return each label with its weighted coordinate sums, weighted sum of squared norms and total weight."""
        clusters, row = np.unique(labels, return_inverse=True)
        flat_index = row[self.owner] * dimensions + self.axis
        shape = (len(clusters), dimensions)
        coordinate_sums = np.bincount(
            flat_index, weights[self.owner] * self.x, np.prod(shape)
        ).reshape(shape)
        scalar_sums = [
            np.bincount(row, weights * self.squares),
            np.bincount(row, weights),
        ]
        return zip(clusters, np.column_stack([coordinate_sums, *scalar_sums]))


@dataclass(frozen=True)
class ClusterStats:
    """The ID, size, centroid and variance of each non-empty cluster."""

    clusters: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    @classmethod
    def of(cls, assignments: DataFrame, dimensions: int) -> Self:
        return cls.of_each(assignments, dimensions, ["cluster"])["cluster"]

    @classmethod
    def of_each(
        cls, assignments: DataFrame, dimensions: int, label_cols: Sequence[str]
    ) -> dict[str, Self]:
        """Compute statistics for several clusterings of the same points, one per column in ``label_cols``."""
        points = assignments.select("peso", "indices", "valores", *label_cols)
        sums = _cluster_sums(
            points,
            dimensions,
            lambda batch, _: [batch[name].to_numpy() for name in label_cols],
        )
        per_clustering = (
            sums.filter(sums["clustering"].to_numpy() == index)
            for index in range(len(label_cols))
        )
        return {
            name: cls._from_sums(table, dimensions)
            for name, table in zip(label_cols, per_clustering)
        }

    @classmethod
    def _from_sums(cls, sums: pa.Table, dimensions: int) -> Self:
        clusters, row = np.unique(sums["cluster"], return_inverse=True)
        totals = np.zeros((len(clusters), dimensions + 2))
        totals[row, sums["axis"]] = sums["total"]
        sizes = totals[:, -1]
        centroids = totals[:, :-2] / sizes[:, None]
        mean_squares = totals[:, -2] / sizes
        variances = mean_squares - (centroids**2).sum(axis=1)
        return cls(
            clusters,
            sizes,
            centroids,
            np.where(variances > _EPSILON * mean_squares, variances, 0),
        )

    @property
    def inertia(self) -> float:
        """The sum of squared distances from each incident to its cluster centroid."""
        return float(self.sizes @ self.variances)

    def moved(self, points: DataFrame) -> Self:
        """Run one k-means iteration in a single pass and return the updated cluster statistics."""
        broadcast = points.sparkSession.sparkContext.broadcast(
            (self.clusters, self.means)
        )

        def assign_labels(
            _: pa.RecordBatch, point_batch: _PointBatch
        ) -> list[np.ndarray]:
            clusters, centroids = broadcast.value
            return [clusters[point_batch.squared_distances(centroids).argmin(axis=0)]]

        weighted_points = points.select("peso", "indices", "valores")
        dimensions = self.means.shape[1]
        return self._from_sums(
            _cluster_sums(weighted_points, dimensions, assign_labels), dimensions
        )

    def assign(self, points: DataFrame) -> DataFrame:
        """Assign each point to its nearest centroid, setting ``cluster`` and the distance ``distancia``."""
        broadcast = points.sparkSession.sparkContext.broadcast(
            (self.clusters, self.means)
        )

        @F.arrow_udf("struct<cluster: int, distancia: double>")
        def find_nearest(indices: pa.Array, values: pa.Array) -> pa.Array:
            clusters, centroids = broadcast.value
            sq_dists = _PointBatch(indices, values).squared_distances(centroids)
            arrays = [
                clusters[sq_dists.argmin(axis=0)].astype(np.int32),
                np.sqrt(sq_dists.min(axis=0)),
            ]
            return pa.StructArray.from_arrays(arrays, ["cluster", "distancia"])

        unassigned = points.drop("cluster", "distancia")
        return unassigned.withColumn(
            "nearest", find_nearest("indices", "valores")
        ).select(*unassigned.columns, "nearest.*")

    def to_table(self, spark: SparkSession) -> DataFrame:
        columns = (
            values.tolist()
            for values in (self.clusters, self.sizes, self.means, self.variances)
        )
        return create_small_dataframe(
            spark,
            list(zip(*columns)),
            "cluster int, size double, mean array<double>, variance double",
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> Self:
        return cls(*map(np.array, zip(*sorted(table.collect()))))

    def separation(self, assignments: DataFrame) -> dict[str, float | None]:
        """Compute the ``SEPARATION_METRICS``, returning None for any that is undefined.

        The silhouette uses squared Euclidean distance, which for unit vectors gives the same score as cosine distance.
        """
        return compute_separation_metrics(assignments, {"cluster": self})["cluster"]

    def _measures(
        self, cluster_totals: Sequence[tuple[int, float, float]]
    ) -> dict[str, float | None]:
        """Compute the separation metrics from (cluster ID, distance sum, silhouette sum) tuples."""
        k, n = len(self.sizes), self.sizes.sum()
        if k < 2:
            return dict.fromkeys(SEPARATION_METRICS)
        _, distance_sums, silhouette_sums = np.array(sorted(cluster_totals)).T
        scatter = distance_sums / self.sizes
        centroid_dists = np.array(
            [np.linalg.norm(self.means - centroid, axis=1) for centroid in self.means]
        )
        similarity = np.divide(
            scatter + scatter[:, None],
            centroid_dists,
            np.zeros_like(centroid_dists),
            where=centroid_dists > 1e-9,
        )
        between_ss = self.sizes @ ((self.means - self.sizes @ self.means / n) ** 2).sum(
            axis=1
        )
        return {
            "silhueta": float(silhouette_sums.sum() / n),
            "davies_bouldin": float(similarity.max(axis=1).mean()),
            "calinski_harabasz": (
                float(between_ss * (n - k) / (self.inertia * (k - 1)))
                if self.inertia
                else None
            ),
        }


def _cluster_sums(
    points: DataFrame,
    dimensions: int,
    label_fn: Callable[[pa.RecordBatch, _PointBatch], list[np.ndarray]],
) -> pa.Table:
    """Aggregate the non-zero ``_PointBatch.sums`` over all points, for each clustering returned by ``label_fn``.

    Each partition is pre-aggregated, so shuffle size depends on the size of the centroids, not the number of points.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(dimensions + 2))
        for batch in batches:
            point_batch = _PointBatch(batch["indices"], batch["valores"])
            for clustering, labels in enumerate(label_fn(batch, point_batch)):
                for cluster, sums in point_batch.sums(
                    labels, batch["peso"].to_numpy(), dimensions
                ):
                    totals[clustering, cluster] += sums
        for key, total in totals.items():
            axis = np.flatnonzero(total)
            keys = [np.full(len(axis), key_part, np.int32) for key_part in key]
            yield pa.record_batch(
                [*keys, axis, total[axis]], ["clustering", "cluster", "axis", "total"]
            )

    partial_sums = points.mapInArrow(
        aggregate_partition, "clustering int, cluster int, axis bigint, total double"
    )
    return (
        partial_sums.groupBy("clustering", "cluster", "axis")
        .agg(F.sum("total").alias("total"))
        .toArrow()
    )


def compute_separation_metrics(
    assignments: DataFrame, clusterings: Mapping[str, ClusterStats]
) -> dict[str, dict[str, float | None]]:
    """Compute the separation metrics for all clusterings from ``ClusterStats.of_each`` in a single pass."""
    broadcast = assignments.sparkSession.sparkContext.broadcast(
        {name: astuple(stats) for name, stats in clusterings.items()}
    )

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            point_batch, weights = (
                _PointBatch(batch["indices"], batch["valores"]),
                batch["peso"].to_numpy(),
            )
            for name, stats in broadcast.value.items():
                clusters, row = np.unique(
                    labels := batch[name].to_numpy(), return_inverse=True
                )
                sums = [
                    np.bincount(row, weights * metric)
                    for metric in point_batch.fit(labels, stats)
                ]
                keys = [pa.repeat(name, len(clusters)), clusters.astype(np.int32)]
                yield pa.record_batch(
                    [*keys, *sums], ["clustering", "cluster", "distancia", "silhueta"]
                )

    totals = (
        assignments.select("peso", "indices", "valores", *clusterings)
        .mapInArrow(
            aggregate_batches,
            "clustering string, cluster int, distancia double, silhueta double",
        )
        .groupBy("clustering", "cluster")
        .sum("distancia", "silhueta")
        .collect()
    )
    return {
        name: stats._measures([row[1:] for row in totals if row.clustering == name])
        for name, stats in clusterings.items()
    }
