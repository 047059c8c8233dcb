"""Apply the stored models to new tickets that are not yet in the latest export."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.models.assignment import (
    assign_regimes,
    assign_themes,
    regime_assignment,
    theme_assignment,
)
from vigia.models.duration import apply_duration_model, train_duration_model
from vigia.models.regimes import apply_regime_clusters, train_regime_clusters
from vigia.models.risk import apply_risk_model, train_risk_model
from vigia.models.themes import apply_title_clusters, text_theme_clustering
from vigia.operators.ranking import get_latest_records
from vigia.session import materialize, run_concurrently
from vigia.sources.changes import build_ticket_range_filter
from vigia.sources.store import Store
from vigia.sources.tables import read_incidents, read_table
from vigia.warehouse.silver import read_silver, to_silver

# Maps each model's scoring function for silver rows to the expression that selects its output.
_MODEL_OUTPUTS = {
    apply_risk_model: "probabilidade",
    apply_duration_model: "duracao_prevista",
    assign_themes: "tema_previsto AS tema",
    assign_regimes: "regime_previsto AS regime",
    apply_regime_clusters: "cluster_nome",
    apply_title_clusters: "cluster AS cluster_titulo",
}


def _train_models(data_dir: str, store: Store) -> None:
    spark = store.spark
    silver = read_silver(store.spark, data_dir)
    standalone_jobs = (text_theme_clustering, theme_assignment, regime_assignment)
    run_concurrently(
        spark,
        [
            lambda: train_risk_model(silver).save(store),
            lambda: train_duration_model(silver).save(store),
            lambda: train_regime_clusters(silver, store),
            *(partial(job, spark, data_dir, store.root) for job in standalone_jobs),
        ],
    )


def triage_incidents(silver: DataFrame, store: Store) -> DataFrame:
    """Return ``numero``, ``seq`` and the outputs of all six stored models, null where a model has no prediction."""
    scored_dfs = run_concurrently(
        store.spark, [partial(score_fn, silver, store) for score_fn in _MODEL_OUTPUTS]
    )
    output_dfs = [
        df.selectExpr("numero", expr)
        for df, expr in zip(scored_dfs, _MODEL_OUTPUTS.values())
    ]
    return reduce(
        lambda acc, df: acc.join(df, "numero", "left"),
        output_dfs,
        silver.select("numero", "seq"),
    )


def new_ticket_triage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, train: bool = True
) -> DataFrame:
    """Predict risk, duration, theme, regime and both clusters for each ticket that arrived after the export.

    Models are trained on the export only, saved, and reloaded to score the latest version of each ticket. If
    ``train`` is false, the models already in ``out_dir`` are used. The ``triagem`` table also stores the scoring time.
    """
    store = Store(spark, out_dir)
    feed_df = read_table(spark, data_dir, "incident_feed")
    if train:
        _train_models(data_dir, store)
    existing_df = read_incidents(spark, data_dir).filter(
        build_ticket_range_filter(feed_df)
    )
    new_df = materialize(
        to_silver(
            get_latest_records(feed_df, "numero").join(
                existing_df, "numero", "left_anti"
            ),
            "seq",
        )
    )
    scored_df = triage_incidents(new_df, store).withColumn(
        "pontuado_em", F.current_timestamp()
    )
    return store.save("triagem", scored_df).drop("pontuado_em")
