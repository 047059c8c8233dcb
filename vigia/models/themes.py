"""Identify problem types (themes) by clustering incident titles."""

from dataclasses import dataclass
from functools import partial
from itertools import chain

from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigia.models.kmeans import fit_kmeans
from vigia.models.training import for_many_passes
from vigia.operators.clusters import (
    SEPARATION_METRICS,
    ClusterStats,
    compute_separation_metrics,
)
from vigia.operators.joins import join_skewed
from vigia.operators.ranking import global_window
from vigia.session import (
    checkpoint,
    materialize,
    ensure_parallelism,
    run_concurrently,
    create_small_dataframe,
)
from vigia.sources.store import Store
from vigia.sources.tables import read_incidents
from vigia.text.cleaning import read_titles
from vigia.text.tfidf import (
    NGRAM_CONFIGS,
    deduplicate_texts,
    deduplicate_titles,
    documents,
    learn_vocabulary,
    vector_entries,
    with_tfidf_vector,
)
from vigia.text.theme_vectors import ThemeVectors

CANDIDATE_KS = (4, 8, 10, 12)
MODEL_NAME = "modelos/temas"

# Each text expands to about a hundred character n-grams, so use fewer rows per task than for incidents.
_TEXTS_PER_TASK = 100_000

# Sort order of each clustering metric, from best to worst.
_METRIC_SORT_ORDER = {
    "silhueta": F.desc,
    "davies_bouldin": F.asc_nulls_last,
    "calinski_harabasz": F.desc,
}


@dataclass(frozen=True)
class TitleClustering:
    """A candidate clustering of the titles for one n-gram config and number of clusters."""

    config: str
    k: int
    vocabulary: DataFrame
    model: KMeansModel
    assigned: DataFrame
    separation: dict[str, float | None]


def _evaluate_models(
    points: DataFrame, models: dict[int, KMeansModel], dimensions: int
) -> dict[int, dict]:
    """Compute cluster separation metrics for each model. All models share the same two passes over the points."""
    cluster_cols = {k: f"cluster_of_{k}" for k in models}
    for k, model in models.items():
        points = model.transform(points).withColumnRenamed("cluster", cluster_cols[k])
    # Exclude titles with no vocabulary terms, since cosine metrics are undefined for zero vectors.
    nonzero = points.select("peso", *vector_entries(), *cluster_cols.values()).filter(
        "size(indices) > 0"
    )
    metrics = compute_separation_metrics(
        nonzero, ClusterStats.of_each(nonzero, dimensions, list(cluster_cols.values()))
    )
    return {k: metrics[name] for k, name in cluster_cols.items()}


def _cluster_representation(texts: DataFrame, config: str) -> list[TitleClustering]:
    vocabulary = learn_vocabulary(texts, NGRAM_CONFIGS[config])
    vectors = with_tfidf_vector(texts, NGRAM_CONFIGS[config], vocabulary)
    points = checkpoint(vectors.select("numero", "peso", "features"))
    models = dict(
        zip(
            CANDIDATE_KS,
            run_concurrently(
                texts.sparkSession,
                [partial(fit_kmeans, points, k) for k in CANDIDATE_KS],
            ),
        )
    )
    metrics = _evaluate_models(points, models, vocabulary.count())

    def build_candidate(k: int) -> TitleClustering:
        assignments = (
            models[k]
            .transform(points)
            .select("numero", "peso", *vector_entries(), "cluster")
        )
        return TitleClustering(
            config, k, vocabulary, models[k], assignments, metrics[k]
        )

    return [build_candidate(k) for k in CANDIDATE_KS]


def fit_candidate_clusterings(texts: DataFrame) -> list[TitleClustering]:
    """Cluster the output of ``deduplicate_texts`` for every combination of n-gram config and candidate k."""
    if texts.isEmpty():
        return []
    repartitioned = for_many_passes(
        texts.drop("descricao"), ["numero"], _TEXTS_PER_TASK
    )
    fit_tasks = [
        partial(_cluster_representation, repartitioned, config)
        for config in NGRAM_CONFIGS
    ]
    return list(chain.from_iterable(run_concurrently(texts.sparkSession, fit_tasks)))


def with_mean_rank(metrics: DataFrame) -> DataFrame:
    """Add ``score_geral``, the mean normalised rank across the three metrics, and mark the lowest as ``escolhido``."""
    ranks = {
        f"{name}_rank": F.rank().over(Window.orderBy(order(name)))
        for name, order in _METRIC_SORT_ORDER.items()
    }
    mean_rank = sum(
        F.col(name) / F.max(name).over(global_window()) for name in ranks
    ) / len(ranks)
    config_order = F.array_position(F.lit(list(NGRAM_CONFIGS)), F.col("config"))
    is_best = (
        F.row_number().over(
            Window.orderBy(F.round("score_geral", 12), config_order, "k")
        )
        == 1
    )
    scored = (
        metrics.withColumns(ranks).withColumn("score_geral", mean_rank).drop(*ranks)
    )
    return scored.withColumn("escolhido", is_best)


def compare_clusterings(
    texts: DataFrame, candidates: list[TitleClustering]
) -> DataFrame:
    """Return one row of metrics per candidate, with the best candidate flagged."""
    incident_count = texts.agg(F.sum("peso")).first()[0]
    rows = [
        (c.config, c.k, incident_count, *map(c.separation.get, SEPARATION_METRICS))
        for c in candidates
    ]
    schema = "config string, k int, documentos bigint, " + ", ".join(
        f"{name} double" for name in SEPARATION_METRICS
    )
    return with_mean_rank(create_small_dataframe(texts.sparkSession, rows, schema))


def _write_theme_reports(vectors: ThemeVectors, store: Store) -> None:
    store.report(
        "temas_palavras", vectors.keywords().withColumnRenamed("tema", "cluster")
    )
    store.report("temas_resumo", vectors.summary().withColumnRenamed("tema", "cluster"))


def _build_assignments(labelled_incidents: DataFrame, config: str, k: int) -> DataFrame:
    assignments = labelled_incidents.selectExpr(
        "numero", "descricao_resumida AS descricao_original", "tema AS cluster"
    )
    return assignments.withColumns({"config": F.lit(config), "k": F.lit(k)})


def _save_best_clustering(
    cleaned: DataFrame, texts: DataFrame, best: TitleClustering, store: Store
) -> DataFrame:
    """Save the model, the theme reports and the per-incident theme assignments, and return the assignments."""
    vectors = checkpoint(best.assigned.withColumnRenamed("cluster", "tema"))
    labelled_texts = checkpoint(texts.join(vectors.select("numero", "tema"), "numero"))

    def label_incidents() -> DataFrame:
        labelled_incidents = join_skewed(
            cleaned, labelled_texts.select("texto", "tema"), "texto"
        )
        assignments = store.save(
            "previsoes/temas",
            _build_assignments(labelled_incidents, best.config, best.k),
        )
        store.export("previsoes/cluster_nlp", assignments)
        return assignments

    artifacts = {"vocabulario": best.vocabulary, "centros": best.model}
    write_tasks = [
        label_incidents,
        lambda: _write_theme_reports(
            ThemeVectors.of(labelled_texts, vectors, best.vocabulary), store
        ),
        lambda: store.save_model(MODEL_NAME, artifacts, config=best.config),
    ]
    return run_concurrently(store.spark, write_tasks)[0]


def cluster_themes(incidents: DataFrame, store: Store) -> DataFrame:
    """Cluster the deduplicated texts, save the best candidate and its reports, and use it to label all incidents."""
    cleaned = materialize(
        documents(ensure_parallelism(incidents.select("numero", "descricao_resumida")))
    )
    texts = deduplicate_texts(cleaned.withColumn("peso", F.lit(1)))
    candidates = {
        (candidate.config, candidate.k): candidate
        for candidate in fit_candidate_clusterings(texts)
    }
    comparison = store.report(
        "temas_candidatos", compare_clusterings(texts, list(candidates.values()))
    )
    if not candidates:
        store.save_notes(MODEL_NAME, config=None)
        return store.save(
            "previsoes/temas",
            _build_assignments(cleaned.withColumn("tema", F.lit(0)), "", 0),
        )
    best = store.report("temas", comparison.filter("escolhido")).first()
    return _save_best_clustering(cleaned, texts, candidates[best.config, best.k], store)


def text_theme_clustering(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Identify problem types from titles, since most automated alerts have a title but no classification.

    Uses the best candidate from ``text_cluster_grid_selection`` and returns the cluster of every incident whose
    title has a meaningful word. Saves each cluster's keywords, size and representative title for manual labelling,
    along with the vocabulary and the centroids.
    """
    return cluster_themes(read_incidents(spark, data_dir), Store(spark, out_dir))


def apply_title_clusters(incidents: DataFrame, store: Store) -> DataFrame:
    """Return ``numero`` and the saved model's ``cluster`` for new incidents whose title has a meaningful word."""
    if not (config := store.notes(MODEL_NAME)["config"]):
        return incidents.selectExpr("numero", "0 AS cluster").limit(0)
    model_path = store.path(MODEL_NAME)
    ngram_config = NGRAM_CONFIGS[config]
    vocabulary = store.spark.read.parquet(f"{model_path}/vocabulario")
    model = KMeansModel.load(f"{model_path}/centros")
    vectors = with_tfidf_vector(documents(incidents), ngram_config, vocabulary)
    return model.transform(vectors).select("numero", "cluster")


def text_cluster_grid_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a grid search over twelve title clusterings and select the best on three quality metrics.

    Returns one row per text representation (``config``) and number of clusters. The metrics have different scales
    and often disagree, so candidates are ranked on each and the best mean rank is selected.
    """
    texts = deduplicate_texts(
        documents(deduplicate_titles(read_titles(spark, data_dir)))
    )
    return compare_clusterings(texts, fit_candidate_clusterings(texts))
