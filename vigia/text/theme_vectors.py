"""Derive keywords, representative titles and cluster quality metrics for themes from TF-IDF vectors."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigia.functions.expressions import or_zero, percent
from vigia.operators.grids import collect_in_order
from vigia.operators.joins import broadcast_if_small
from vigia.operators.ranking import global_window, top
from vigia.session import checkpoint
from vigia.sources.logs import read_themed_incidents
from vigia.text.tfidf import (
    NGRAM_CONFIGS,
    deduplicate_texts,
    deduplicate_titles,
    documents,
    learn_vocabulary,
    vectorise,
)

NUM_KEYWORDS = 15
NUM_LABEL_KEYWORDS = 5
SIMILARITY_TOLERANCE = 1e-9

# Distances are differences of sums, so a true 0 can carry this much floating-point error.
_EPSILON = 1e-12


def _explode_vectors(vectors: DataFrame) -> DataFrame:
    """Explode to one row per text and term; an empty vector yields one row with a null index and value."""
    entry = F.inline_outer(F.arrays_zip("indices", "valores")).alias("indice", "valor")
    return vectors.select("tema", "numero", "peso", entry)


@dataclass(frozen=True)
class ThemeVectors:
    """Distinct ``texts`` per theme, their ``vectors``, and the theme centroids (``centres``)."""

    texts: DataFrame
    vectors: DataFrame
    centres: DataFrame

    @classmethod
    def of(cls, texts: DataFrame, vectors: DataFrame, vocabulary: DataFrame) -> Self:
        sizes = texts.groupBy("tema").agg(F.sum("peso").alias("size"))
        centroids = (
            _explode_vectors(vectors)
            .groupBy("tema", "indice")
            .agg(F.sum(F.col("peso") * F.col("valor")).alias("total"))
            .join(F.broadcast(vocabulary), "indice")
            .join(sizes, "tema")
            .selectExpr("tema", "indice", "termo AS palavra", "total / size AS score")
        )
        return cls(texts, vectors, checkpoint(centroids))

    def keywords(self, n: int = NUM_KEYWORDS) -> DataFrame:
        """Return the top ``n`` terms per theme. Scores that differ only by floating-point error are tied."""
        ranked = top(
            self.centres, n, [F.desc(F.round("score", 9)), "palavra"], ["tema"]
        )
        return ranked.select("tema", "palavra", "posicao", "score")

    def _similarities(self) -> DataFrame:
        """Compute the cosine similarity between each text and its theme's centroid."""
        norm = F.sqrt(F.sum(F.col("score") ** 2).over(Window.partitionBy("tema")))
        unit_centroids = self.centres.select(
            "tema", "indice", (F.col("score") / norm).alias("direction")
        )
        return checkpoint(
            _explode_vectors(self.vectors)
            .join(broadcast_if_small(unit_centroids), ["tema", "indice"], "left")
            .groupBy("tema", "numero", "peso")
            .agg(
                or_zero(F.sum(F.col("valor") * F.col("direction"))).alias(
                    "similaridade"
                )
            )
        )

    def summary(self) -> DataFrame:
        """Return each theme's size, keyword label and the title closest to its centroid by cosine similarity."""
        similarities = self._similarities()
        size = F.sum("peso")
        themes = similarities.groupBy("tema").agg(
            size.alias("quantidade"),
            percent(size, F.sum(size).over(global_window())).alias("percentual"),
            (F.max("similaridade") - SIMILARITY_TOLERANCE).alias("near_enough"),
        )
        nearest = similarities.join(broadcast_if_small(themes), "tema").filter(
            "similaridade >= near_enough"
        )
        label = F.array_join(collect_in_order("palavra"), " | ").alias("rotulo")
        return (
            broadcast_if_small(top(nearest, 1, ["numero"], ["tema"]))
            .join(self.texts.select("numero", "descricao"), "numero")
            .join(
                self.keywords(NUM_LABEL_KEYWORDS).groupBy("tema").agg(label),
                "tema",
                "left",
            )
            .fillna({"rotulo": ""})
            .select(
                "tema",
                "quantidade",
                "percentual",
                "rotulo",
                "numero",
                "descricao",
                "similaridade",
            )
        )


def _clamp_distance(distance: Column) -> Column:
    return F.when(distance > _EPSILON, distance).otherwise(0.0)


def _compute_cluster_stats(entries: DataFrame, centroids: DataFrame) -> DataFrame:
    """Compute each theme's ``size``, squared centroid norm (``length``), ``spread`` and summed ``silhouette``.

    The mean cosine distance from a unit vector to a theme's texts is one minus its dot product with their centroid.
    A theme that shares no term with the vector is at the maximum distance, so only shared terms need to be joined.
    """
    is_own_theme, (dot_product, size, weight) = F.col("other") == F.col("tema"), map(
        F.col, ["product", "size", "peso"]
    )
    similarities = (
        entries.join(
            broadcast_if_small(centroids.selectExpr("tema AS other", "indice", "mean")),
            "indice",
        )
        .groupBy("tema", "numero", "peso", "other")
        .agg(F.sum(F.col("valor") * F.col("mean")).alias("product"))
        .groupBy("tema", "numero", "peso")
        .agg(
            F.max(F.when(is_own_theme, dot_product)).alias("own"),
            or_zero(F.max(F.when(~is_own_theme, dot_product))).alias("rival"),
        )
    )
    intra_dist = F.try_divide(_clamp_distance(1 - F.col("own")) * size, size - 1)
    inter_dist = _clamp_distance(1 - F.col("rival"))
    silhouette = or_zero(
        F.try_divide(inter_dist - intra_dist, F.greatest(intra_dist, inter_dist))
    )
    dist_to_centroid = F.sqrt(_clamp_distance(1 - 2 * F.col("own") + F.col("length")))
    themes = centroids.groupBy("tema", "size").agg(
        F.sum(F.col("mean") ** 2).alias("length")
    )
    return checkpoint(
        similarities.join(broadcast_if_small(themes), "tema")
        .groupBy("tema", "size", "length")
        .agg(
            F.sum(weight * dist_to_centroid / size).alias("spread"),
            F.sum(weight * silhouette).alias("silhouette"),
        )
    )


def _davies_bouldin(cluster_stats: DataFrame, centroids: DataFrame) -> Column:
    """Compute the Davies-Bouldin index. A dummy zero dimension keeps centroid pairs with no shared term in the join."""
    components = centroids.select("tema", "indice", "mean").union(
        cluster_stats.selectExpr("tema", "-1", "0D")
    )
    pairs = (
        components.join(
            broadcast_if_small(components.toDF("other", "indice", "other_mean")),
            "indice",
        )
        .groupBy("tema", "other")
        .agg(F.sum(F.col("mean") * F.col("other_mean")).alias("product"))
        .join(cluster_stats, "tema")
        .join(
            cluster_stats.selectExpr(
                "tema AS other", "length AS other_length", "spread AS other_spread"
            ),
            "other",
        )
    )
    centroid_dist = F.sqrt(
        _clamp_distance(F.expr("length + other_length - 2 * product"))
    )
    similarity_ratio = or_zero(
        F.try_divide(F.expr("spread + other_spread"), centroid_dist)
    )
    return (
        pairs.groupBy("tema")
        .agg(F.max(similarity_ratio).alias("worst"))
        .agg(F.avg("worst"))
        .scalar()
    )


def compute_theme_separation(vectors: DataFrame) -> DataFrame:
    """Compute ``theme_cluster_quality`` for any TF-IDF vectors. Centroids stay distributed to support many themes."""
    non_empty = checkpoint(vectors).filter("size(indices) > 0")
    entries = _explode_vectors(non_empty)
    sizes = non_empty.groupBy("tema").agg(F.sum("peso").alias("size"))
    totals = entries.groupBy("tema", "indice").agg(
        F.sum(F.col("peso") * F.col("valor")).alias("total")
    )
    centroids = checkpoint(
        totals.join(sizes, "tema").withColumn("mean", F.col("total") / F.col("size"))
    )
    cluster_stats = _compute_cluster_stats(entries, centroids)
    squared_norm_of_sum = (
        centroids.groupBy("indice")
        .agg(F.sum("total").alias("total"))
        .agg(F.sum(F.col("total") ** 2))
        .scalar()
    )
    global_stats = cluster_stats.agg(
        or_zero(F.sum("size")).alias("documentos"),
        F.count("*").alias("temas"),
        F.sum("silhouette").alias("silhouette"),
        F.sum(F.col("size") * _clamp_distance(1 - F.col("length"))).alias("within"),
    )
    n, k, within_ss = map(F.col, ["documentos", "temas", "within"])
    between_ss = n * _clamp_distance(1 - (within_ss + squared_norm_of_sum / n) / n)
    metrics = {
        "silhueta": F.col("silhouette") / n,
        "davies_bouldin": _davies_bouldin(cluster_stats, centroids),
        "calinski_harabasz": F.try_divide(between_ss * (n - k), within_ss * (k - 1)),
    }
    return global_stats.select(
        n, k, *(F.when(k > 1, metric).alias(name) for name, metric in metrics.items())
    )


def _vectorise_published_themes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the distinct texts of the themed incidents, their unigram and bigram vectors, and the vocabulary."""
    ngram_config = NGRAM_CONFIGS["word_1_2"]
    themed_incidents = read_themed_incidents(spark, data_dir)
    texts = deduplicate_texts(
        documents(deduplicate_titles(themed_incidents, ["tema"])), ["tema"]
    )
    vocabulary = learn_vocabulary(texts, ngram_config)
    return texts, vectorise(texts, ngram_config, vocabulary, ["tema"]), vocabulary


def theme_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top fifteen keywords of each published theme, to show what kind of problem it represents.

    Keywords are unigrams or bigrams. ``score`` is the mean TF-IDF weight over the theme's titles, which is
    high for terms that are common in the theme and rare elsewhere.
    """
    return ThemeVectors.of(*_vectorise_published_themes(spark, data_dir)).keywords()


def theme_representatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each published theme with its size, a five-keyword label and a representative incident.

    The representative is the incident whose title has the highest cosine similarity to the theme's centroid.
    Ties are broken by the lowest ticket number.
    """
    texts, vectors, vocabulary = _vectorise_published_themes(spark, data_dir)
    return ThemeVectors.of(texts, checkpoint(vectors), vocabulary).summary()


def theme_cluster_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the cluster quality of the published themes, to help decide when to recluster.

    Returns one row over all titles with an in-vocabulary term: the cosine silhouette and Calinski-Harabasz index
    (higher is better) and the Davies-Bouldin index (lower is better). All three are null with fewer than two themes.
    """
    _, vectors, _ = _vectorise_published_themes(spark, data_dir)
    return compute_theme_separation(vectors)
