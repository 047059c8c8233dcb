"""Refresh the dashboards from the output of the daily model batch."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.domain import HORIZONS
from vigia.plans.model_batch import daily_model_batch_run
from vigia.reports.model_health import model_traffic_light
from vigia.reports.regimes import regime_profile
from vigia.reports.risk import risk_work_queue
from vigia.reports.themes import theme_profile
from vigia.session import run_concurrently, create_small_dataframe
from vigia.sources.store import Store
from vigia.sources.tables import SCHEMAS, Inputs, to_ddl
from vigia.warehouse.silver import SILVER_COLUMNS, inputs_from_silver

# Maps each report to the label, count and value expressions used for its rows in the overview.
DASHBOARDS = {
    risk_work_queue: ("numero", "posicao", "pct"),
    regime_profile: ("regime", "incidentes", "mediana_h"),
    theme_profile: ("string(tema)", "incidentes", "horas_estimadas"),
    model_traffic_light: ("modelo", "n", "valor"),
}

# Maps each prediction log to the published table and column expressions it is built from.
_PUBLISHED_LOGS = {
    "risk_log": (
        "previsao_sla",
        "probabilidade",
        "string(NULL) AS probabilidade_texto",
    ),
    "duration_log": ("previsao_duracao", "duracao_prevista"),
    "regime_labels": ("clusters_incidentes", "cluster_nome AS regime"),
    "theme_labels": ("cluster_nlp", "bigint(cluster) AS tema"),
}


def _read_published_forecasts(published: Store) -> DataFrame:
    """Union the five forecast tables, with each row's target date in ``data_alvo``."""
    shift_forecasts = published.read("previsao_turno")
    forecast_dfs = [
        shift_forecasts.selectExpr(
            "data AS data_alvo", "'D+1' AS horizonte", "turno", "previsto"
        )
    ]
    for days in HORIZONS.values():
        target_date = (
            f"if(origem = 'projecao', data, date_add(data, {days})) AS data_alvo"
        )
        forecast_dfs += [
            published.read(f"previsao_d{days}").select(
                "data_alvo", "horizonte", "previsto"
            ),
            published.read(f"previsao_d{days}_por_cluster").selectExpr(
                target_date, "horizonte", "regime", "previsto"
            ),
        ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), forecast_dfs
    )


def load_published_inputs(store: Store) -> Inputs:
    """Load inputs for reports or the SQL console, using only the model batch's latest published output in ``store``.

    The batch reassigns theme IDs, so ``theme_names`` is empty.
    """
    published = store.child("publicado")
    logs = {
        log: published.read(table).selectExpr("numero", *exprs)
        for log, (table, *exprs) in _PUBLISHED_LOGS.items()
    }
    logs["forecast_log"] = _read_published_forecasts(published)
    load_metadata = {
        "seq": F.xxhash64("*"),
        "dt_carga": F.lit("1970-01-01").cast("timestamp_ntz"),
    }
    return Inputs.of(published.root).replacing(
        **inputs_from_silver(published.read("incidentes").toDF(*SILVER_COLUMNS)),
        **{name: log.withColumns(load_metadata) for name, log in logs.items()},
        theme_names=create_small_dataframe(
            store.spark, [], to_ddl(SCHEMAS["theme_names"])
        ),
    )


def refresh_dashboards(store: Store) -> DataFrame:
    """Overwrite the reports in ``paineis`` using the latest published output and return an overview of their rows."""
    inputs = load_published_inputs(store)

    def refresh(report) -> DataFrame:
        report_df = store.save(
            f"paineis/{report.__name__}", report(store.spark, inputs)
        )
        return report_df.selectExpr(f"'{report.__name__}'", *DASHBOARDS[report]).toDF(
            "relatorio", "rotulo", "n", "valor"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            store.spark, [partial(refresh, report) for report in DASHBOARDS]
        ),
    )


def published_dashboard_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, train: bool = True
) -> DataFrame:
    """Run the daily model batch and rebuild the work queue, both profiles and the model ratings from its output.

    If ``train`` is false, the output already published in ``out_dir`` is used. All four reports are saved in full.
    Returns one overview row per report row, with its label, a count or rank ``n``, and its main metric.
    """
    store = Store(spark, out_dir)
    if train:
        daily_model_batch_run(spark, data_dir, store.root)
    return refresh_dashboards(store)
