"""Encode incidents as standardised feature vectors from the attributes known at opening time."""

from dataclasses import dataclass
from functools import cached_property
from heapq import nlargest
from typing import Self

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from vigia.domain import HIGH_PRIORITY, PRIORITIES
from vigia.functions.calendar import weekend_flag
from vigia.functions.expressions import explode_records
from vigia.functions.incident import probe_alert_flag
from vigia.operators.grids import unpivot_dimensions
from vigia.operators.joins import broadcast_if_small
from vigia.operators.ranking import top, with_row_number
from vigia.session import checkpoint, materialize, run_concurrently
from vigia.sources.store import Store
from vigia.warehouse.silver import read_silver

TEXT_ATTRIBUTES = [
    "prioridade",
    "produto",
    "categoria",
    "subcategoria",
    "grupo_designado",
    "item_configuracao",
    "aberto_por",
]
NUMERIC_ATTRIBUTES = ["hora", "dia_semana", "fim_de_semana", "mes", "tem_am"]
ATTRIBUTES = TEXT_ATTRIBUTES + NUMERIC_ATTRIBUTES

# Number of top values to keep per high-cardinality attribute, and the placeholder for all other values.
TOP_VALUE_LIMITS = {"item_configuracao": 100, "categoria": 30, "subcategoria": 30}
OTHER = "OUTROS"

_ASSET = "item_configuracao"
# Use far more buckets than top assets, so most buckets hold only rare assets. The count does not affect results.
_ASSET_BUCKET = f"pmod(hash({_ASSET}), 4096)"


def _collect_top_values(
    incidents: DataFrame, bucket_sizes: dict[int, int], min_bucket_size: int
) -> list[Row]:
    """Collect the top values per high-cardinality attribute, skipping asset buckets below ``min_bucket_size``."""
    large_buckets = (
        ", ".join(
            str(bucket)
            for bucket, size in bucket_sizes.items()
            if size >= min_bucket_size
        )
        or "NULL"
    )
    candidates = incidents.withColumn(
        _ASSET, F.when(F.expr(f"{_ASSET_BUCKET} IN ({large_buckets})"), F.col(_ASSET))
    )
    counts = (
        unpivot_dimensions(candidates, list(TOP_VALUE_LIMITS))
        .groupBy("dimensao", "valor")
        .count()
    )
    return top(
        counts, max(TOP_VALUE_LIMITS.values()), [F.desc("count"), "valor"], ["dimensao"]
    ).collect()


def find_frequent_values(silver: DataFrame) -> dict[str, list[str]]:
    """Return the most frequent values of each high-cardinality attribute.

    The number of rare assets grows with the data, and so would the partial counts each task shuffles. To avoid this,
    incidents are first counted per asset hash bucket, and buckets smaller than the last top asset's count are pruned.
    """
    incidents = silver.filter("aberto IS NOT NULL")
    asset_limit = TOP_VALUE_LIMITS[_ASSET]
    bucket_sizes = dict(incidents.groupBy(F.expr(_ASSET_BUCKET)).count().collect())
    # Assume top assets rarely share a bucket and mostly fill at least half of theirs. Retry if this prunes too much.
    estimated_cutoff = (
        min(nlargest(round(0.9 * asset_limit), bucket_sizes.values()), default=0) // 2
    )
    top_values = _collect_top_values(incidents, bucket_sizes, estimated_cutoff)
    safe_cutoff = next(
        (
            row["count"]
            for row in top_values
            if row.dimensao == _ASSET and row.posicao == asset_limit
        ),
        0,
    )
    if any(safe_cutoff <= size < estimated_cutoff for size in bucket_sizes.values()):
        top_values = _collect_top_values(incidents, bucket_sizes, safe_cutoff)
    return {
        name: sorted(
            row.valor
            for row in top_values
            if row.dimensao == name and row.posicao <= limit
        )
        for name, limit in TOP_VALUE_LIMITS.items()
    }


def with_attributes(silver: DataFrame, kept: dict[str, list[str]]) -> DataFrame:
    """Derive all ``ATTRIBUTES`` for incidents with an opening time, merging the rare top priority into the second."""
    priority = F.col("prioridade")
    return silver.filter("aberto IS NOT NULL").withColumns(
        {
            **{
                name: F.when(F.col(name).isin(values), F.col(name)).otherwise(OTHER)
                for name, values in kept.items()
            },
            "prioridade": F.when(priority == PRIORITIES[0], HIGH_PRIORITY).otherwise(
                priority
            ),
            "hora": F.hour("aberto"),
            "dia_semana": F.weekday("aberto"),
            "fim_de_semana": weekend_flag("aberto"),
            "mes": F.month("aberto"),
            "tem_am": probe_alert_flag(),
        }
    )


def clustering_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the twelve attributes used to cluster incidents into workload types.

    Returns one row per incident with an opening time: its classification, calendar fields and application probe
    alert flag. Rare assets and categories are grouped into 'OUTROS' to prevent each from forming its own
    cluster.
    """
    silver = read_silver(spark, data_dir)
    return with_attributes(silver, find_frequent_values(silver)).select(
        "numero", *ATTRIBUTES
    )


def _compute_feature_stats(attributes: DataFrame) -> DataFrame:
    """Compute ``media`` and ``desvio`` per feature. Numeric features are never null, so the max count is the total."""
    entries = [
        {"atributo": F.lit(name), "valor": F.col(name), "x": F.lit(1)}
        for name in TEXT_ATTRIBUTES
    ]
    entries += [
        {"atributo": F.lit(name), "valor": F.lit(""), "x": F.col(name)}
        for name in NUMERIC_ATTRIBUTES
    ]
    weighted = F.col("peso").cast("double") * F.col("x")
    sums = checkpoint(
        attributes.select("peso", explode_records(entries))
        .filter("valor IS NOT NULL")
        .groupBy("atributo", "valor")
        .agg(
            F.sum("peso").alias("rows"),
            F.sum(weighted).alias("total"),
            F.sum(weighted * F.col("x")).alias("squares"),
        )
    )
    return sums.withColumn("n", sums.agg(F.max("rows")).scalar()).selectExpr(
        "atributo",
        "valor",
        "total / n AS media",
        "sqrt(greatest(n * squares - total * total, 0)) / n AS desvio",
    )


@dataclass(frozen=True)
class FeatureSpace:
    """Feature space of one-hot encoded text attributes plus numeric attributes, each scaled to unit variance.

    ``axes`` has one row per feature: ``atributo``, ``valor``, ``media``, ``desvio`` and ``indice``. Vectors are
    divided by ``desvio`` but not centred, since centring would make them dense without changing any distance.
    """

    kept: dict[str, list[str]]
    axes: DataFrame

    @classmethod
    def fit(cls, attributes: DataFrame, kept: dict[str, list[str]]) -> Self:
        """Fit the feature statistics on the output of ``with_attributes``, weighted by the incident count ``peso``."""
        stats = with_row_number(
            _compute_feature_stats(attributes), ["atributo", "valor"]
        )
        return cls(
            kept,
            materialize(
                stats.withColumn("indice", (F.col("posicao") - 1).cast("int")).drop(
                    "posicao"
                )
            ),
        )

    @classmethod
    def load(cls, store: Store, name: str) -> Self:
        return cls(
            store.notes(name)["kept"],
            store.spark.read.parquet(f"{store.path(name)}/eixos"),
        )

    def save(
        self, store: Store, name: str, artifacts: dict | None = None, **notes
    ) -> None:
        """Save the feature space, along with any ``artifacts`` of a model trained on it."""
        store.save_model(
            name, {"eixos": self.axes, **(artifacts or {})}, kept=self.kept, **notes
        )

    @cached_property
    def dimensions(self) -> int:
        return self.axes.count()

    @cached_property
    def varying_axes(self) -> DataFrame:
        return self.axes.filter("desvio > 0")

    @cached_property
    def _numeric_axes(self) -> list:
        return self.varying_axes.filter(
            F.col("atributo").isin(NUMERIC_ATTRIBUTES)
        ).collect()

    def encode(self, attributes: DataFrame) -> DataFrame:
        """Add each row's sparse vector as ``indices`` and ``valores``. Null and unseen values are omitted."""
        indices, values = {}, {}
        for feature in self._numeric_axes:
            indices[feature.atributo] = F.array(F.lit(feature.indice))
            values[feature.atributo] = F.array(F.col(feature.atributo) / feature.desvio)
        # Join all attributes to the same lookup table so that Spark broadcasts or shuffles it only once.
        lookup_exprs = [
            "atributo || '=' || valor AS axis",
            "array(indice) AS index",
            "array(1 / desvio) AS value",
        ]
        feature_lookup = broadcast_if_small(self.varying_axes.selectExpr(*lookup_exprs))
        encoded = attributes
        for name in TEXT_ATTRIBUTES:
            keyed = encoded.withColumn("_axis", F.concat(F.lit(f"{name}="), name))
            encoded = keyed.join(
                feature_lookup.toDF("_axis", f"{name}_index", f"{name}_value"),
                "_axis",
                "left",
            )
            indices[name], values[name] = F.nvl(f"{name}_index", F.array()), F.nvl(
                f"{name}_value", F.array()
            )
        # Features are indexed in attribute name order, and sparse vectors require ascending indices.
        return encoded.select(
            *attributes.columns,
            F.concat(*(indices[name] for name in sorted(indices))).alias("indices"),
            F.concat(*(values[name] for name in sorted(values))).alias("valores"),
        )


def feature_scaling(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode incidents as standardised vectors so that all features have equal weight in distance-based models.

    Saves each incident's sparse vector, and the feature space for encoding new rows. Returns one row per feature
    with its mean and population standard deviation; ``valor`` is empty for the numeric attributes.
    """
    store = Store(spark, out_dir)
    silver = read_silver(spark, data_dir)
    frequent_values = find_frequent_values(silver)
    attributes = with_attributes(silver, frequent_values).select(
        "numero", *ATTRIBUTES, F.lit(1).alias("peso")
    )
    space = FeatureSpace.fit(attributes, frequent_values)
    vectors = space.encode(attributes).select("numero", "indices", "valores")
    run_concurrently(
        spark,
        [
            lambda: space.save(store, "modelos/espaco_atributos"),
            lambda: store.save("vetores_incidentes", vectors),
        ],
    )
    return space.axes.drop("indice")
