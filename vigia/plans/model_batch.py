"""Daily model batch: load silver, run seven model jobs and publish their tables."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.forecasting.daily import forecast_daily_volume
from vigia.forecasting.regimes import forecast_regime_demand
from vigia.forecasting.series import filter_series_incidents
from vigia.forecasting.shifts import forecast_shift_volume
from vigia.models.duration import predict_durations
from vigia.models.regimes import cluster_regimes
from vigia.models.risk import predict_risk
from vigia.models.themes import cluster_themes
from vigia.models.training import IS_TEST
from vigia.plans.stages import run_stages
from vigia.session import run_concurrently
from vigia.sources.store import Store
from vigia.sources.tables import read_incidents, table_path
from vigia.warehouse.publishing import count_rows_and_duplicate_keys, publish_silver
from vigia.warehouse.silver import load_silver


@dataclass(frozen=True)
class PublishSpec:
    """Definition of a published table: its ``source`` table, unique ``key`` and SQL filter (``rows``)."""

    source: str
    key: tuple[str, ...] = ("numero",)
    rows: str = "true"

    def worked_on(self, store: Store) -> DataFrame:
        """Return the job's input incidents: the source table, or the time series incidents for a forecast."""
        return (
            store.read(self.source)
            if "numero" in self.key
            else filter_series_incidents(store.read("silver"))
        )


_REGIME_DAY_KEY = ("regime", "origem", "data")

PREDICTIONS = {
    "previsao_d1": PublishSpec(
        "previsoes/volume_diario", ("data_base",), "horizonte = 'D+1'"
    ),
    "previsao_d7": PublishSpec(
        "previsoes/volume_diario", ("data_base",), "horizonte = 'D+7'"
    ),
    "previsao_turno": PublishSpec("previsoes/volume_turno", ("data", "turno")),
    "previsao_sla": PublishSpec("previsoes/risco_ola", rows=IS_TEST),
    "previsao_duracao": PublishSpec("previsoes/duracao", rows=IS_TEST),
    "clusters_incidentes": PublishSpec("previsoes/regimes"),
    "cluster_nlp": PublishSpec("previsoes/temas"),
    "previsao_d1_por_cluster": PublishSpec(
        "previsoes/volume_por_regime", _REGIME_DAY_KEY, "horizonte = 'D+1'"
    ),
    "previsao_d7_por_cluster": PublishSpec(
        "previsoes/volume_por_regime", _REGIME_DAY_KEY, "horizonte = 'D+7'"
    ),
    "metricas_previsao_por_cluster": PublishSpec(
        "metricas/volume_por_regime", ("regime", "horizonte")
    ),
}
PUBLISHED = {"incidentes": PublishSpec("silver"), **PREDICTIONS}


def forecast_fresh_regimes(silver: DataFrame, store: Store) -> DataFrame:
    """Forecast demand per regime using the regime assignments from the current run."""
    regimes_df = store.read("previsoes/regimes").selectExpr(
        "numero", "cluster_nome AS regime"
    )
    return forecast_regime_demand(silver, regimes_df, store)


def _run_model_stage(
    job: Callable[[DataFrame, Store], DataFrame], store: Store
) -> dict[str, int]:
    return {"previsoes": job(store.read("silver"), store).count()}


def _run_publish_stage(store: Store) -> dict[str, int]:
    publish_store = store.child("publicado")
    tasks = [partial(publish_silver, store.read("silver"), publish_store)]
    for name, spec in PREDICTIONS.items():
        tasks.append(
            partial(publish_store.save, name, store.read(spec.source).filter(spec.rows))
        )
    run_concurrently(store.spark, tasks)
    return {}


def _summarize_table(name: str, spec: PublishSpec, store: Store) -> DataFrame:
    input_count = spec.worked_on(store).agg(F.count("*")).scalar()
    counts_df = count_rows_and_duplicate_keys(store.read(f"publicado/{name}"), spec.key)
    return counts_df.select(
        F.lit(name).alias("tabela"), input_count.alias("entrada"), "*"
    )


def daily_model_batch_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the incidents, train and apply all seven models, and publish silver and the predictions.

    All models read the same stored silver table. Nothing is written to ``publicado`` unless every job succeeds, and
    an interrupted run resumes when given the same ``out_dir``. Returns one row per published table with its
    input incident count (``entrada``), row count and duplicate key count, which must be 0.
    """
    store = Store(spark, out_dir)
    independent_jobs = {
        "risk": predict_risk,
        "themes": cluster_themes,
        "durations": predict_durations,
        "regimes": cluster_regimes,
        "shift_volume": forecast_shift_volume,
        "daily_volume": forecast_daily_volume,
    }
    steps = [
        {
            "silver": lambda stage_store: {
                "silver": load_silver(
                    read_incidents(spark, data_dir), stage_store
                ).count()
            }
        },
        {
            name: partial(_run_model_stage, job)
            for name, job in independent_jobs.items()
        },
        {"regime_demand": partial(_run_model_stage, forecast_fresh_regimes)},
        {"publish": _run_publish_stage},
    ]
    run_stages(store, "modelos", table_path(data_dir, "incidents"), steps)
    return reduce(
        DataFrame.union,
        (_summarize_table(name, spec, store) for name, spec in PUBLISHED.items()),
    )
