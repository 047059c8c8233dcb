from collections import Counter

import pytest

from tests.brute_force import clean_words, run_reference_sql
from tests.support import assert_same_rows, at, collect_rows, run_sql, ticket_id
from vigia.plain_sql import load_sql
from vigia.plans import model_batch, warehouse_run
from vigia.plans.dashboards import published_dashboard_refresh, load_published_inputs
from vigia.plans.stages import run_stages
from vigia.plans.triage import new_ticket_triage
from vigia.reports.adhoc import adhoc_sql_console
from vigia.sources.tables import read_table
from vigia.warehouse.controls import LoadError
from vigia.warehouse.quality import QualityError
from vigia.warehouse.silver import silver_incidents

# Synthetic CSV export record.
CSV_RECORD = "INC1;2 - Alta;;;;Team01;;2025-12-01 10:00:00;;2025-12-01 11:00:00;3600;;Fila cheia;;Manual;;Encerrado;SIM;"


def stop(*_):
    raise InterruptedError


def test_stages_are_retried_and_resumed(store, tmp_path):
    source_file = tmp_path / "delivery"
    call_counts = Counter()
    source_file.write_text("first")

    def make_stage(name, failures=0):
        def run(_):
            call_counts[name] += 1
            return (
                stop() if call_counts[name] <= failures else {name: call_counts[name]}
            )

        return {name: run}

    stages = [
        make_stage("load"),
        make_stage("flaky", failures=4),
        make_stage("publish"),
    ]
    with pytest.raises(InterruptedError):
        run_stages(store, "daily", str(source_file), stages, retries=2)
    assert call_counts == {"load": 1, "flaky": 3}
    assert run_stages(store, "daily", str(source_file), stages, retries=2)["flaky"] == {
        "flaky": 5
    }
    assert call_counts == {"load": 1, "flaky": 5, "publish": 1}
    source_file.write_text("the next day")
    run_stages(store, "daily", str(source_file), stages)
    assert call_counts == {"load": 2, "flaky": 6, "publish": 2}


def test_run_resumes_only_if_source_and_tables_are_unchanged(spark, store, tmp_path):
    source_file = tmp_path / "delivery" / "month" / "export"
    loaded_row_counts = []
    source_file.parent.mkdir(parents=True)
    source_file.write_text("wrong")

    def load(stage_store):
        loaded_row_counts.append(stage_store.save("loaded", spark.range(1)).count())
        return {}

    def run_and_count_loads():
        with pytest.raises(InterruptedError):
            run_stages(
                store,
                "daily",
                str(tmp_path / "delivery"),
                [{"load": load}, {"publish": stop}],
            )
        return len(loaded_row_counts)

    assert run_and_count_loads() == run_and_count_loads() == 1
    source_file.write_text("right")
    assert run_and_count_loads() == 2
    store.save("loaded", spark.range(5))
    assert run_and_count_loads() == 3


def test_rerun_overwrites_tables_modified_by_another_job(spark, small_dir, store):
    initial_totals = collect_rows(
        warehouse_run.warehouse_daily_run(spark, small_dir, store.root)
    )
    silver_incidents(spark, small_dir, store.root)
    with pytest.raises(LoadError):
        warehouse_run.reconcile(warehouse_run.compute_control_totals(store))
    assert_same_rows(
        collect_rows(warehouse_run.warehouse_daily_run(spark, small_dir, store.root)),
        initial_totals,
    )


def test_warehouse_run_resumes_from_failed_stage(
    spark, awkward_dir, store, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse_run, "gold_stage", stop)
        warehouse_run.warehouse_daily_run(spark, awkward_dir, store.root)
    monkeypatch.setattr(warehouse_run, "load_bronze", stop)
    totals_df = warehouse_run.warehouse_daily_run(spark, awkward_dir, store.root)
    assert_same_rows(
        collect_rows(totals_df), run_sql(load_sql("warehouse_daily_run"), awkward_dir)
    )
    quarantine_reasons = {
        reason
        for row in store.read("quarentena").collect()
        for reason in row.motivos.split(",")
    }
    assert {
        "nulo:numero",
        "substituido",
        "dominio:status",
        "datas",
    } <= quarantine_reasons


def test_failed_validation_leaves_gold_unchanged(spark, tables, store):
    warehouse_run.warehouse_daily_run(
        spark, tables(incident_csv=[{"texto": CSV_RECORD}]), store.root
    )
    invalid_input_dir = tables(
        incident_csv=[{"texto": CSV_RECORD.replace("Encerrado", "Novo")}]
    )
    with pytest.raises(QualityError):
        warehouse_run.warehouse_daily_run(spark, invalid_input_dir, store.root)
    assert store.read("incidentes_diarios").first().total_abertos == 1


def test_failed_model_job_publishes_no_tables(spark, empty_dir, store, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(model_batch, "predict_durations", stop)
        model_batch.daily_model_batch_run(spark, empty_dir, store.root)
    assert not any(store.exists(f"publicado/{name}") for name in model_batch.PUBLISHED)
    monkeypatch.setattr(model_batch, "load_silver", stop)
    assert model_batch.daily_model_batch_run(spark, empty_dir, store.root).count() == 11


@pytest.mark.slow
def test_model_batch_publishes_all_tables(spark, awkward_dir, store):
    published_pdf = (
        model_batch.daily_model_batch_run(spark, awkward_dir, store.root)
        .toPandas()
        .set_index("tabela")
    )
    silver_pdf = run_reference_sql("silver_incidents", awkward_dir)
    dated_pdf = silver_pdf[silver_pdf.aberto.notna()]
    assert (
        len(published_pdf) == 11
        and (published_pdf.linhas > 0).all()
        and not published_pdf.chaves_repetidas.any()
    )
    assert (
        published_pdf.linhas["incidentes"]
        == published_pdf.entrada["incidentes"]
        == len(silver_pdf)
    )
    assert published_pdf.linhas["clusters_incidentes"] == len(dated_pdf)
    assert (
        published_pdf.entrada["previsao_turno"]
        == (dated_pdf.aberto >= "2025-01-01").sum()
    )
    assert (
        published_pdf.entrada["previsao_sla"] == (dated_pdf.entrou_kpi == "SIM").sum()
    )
    assert published_pdf.entrada["previsao_duracao"] == (dated_pdf.duracao >= 0).sum()
    assert (
        published_pdf.linhas["previsao_d7"]
        == (
            run_reference_sql("daily_series_features", awkward_dir).conjunto == "teste"
        ).sum()
    )
    assert published_pdf.linhas["metricas_previsao_por_cluster"] == 6

    dashboard_pdf = (
        published_dashboard_refresh(spark, "unused", store.root, train=False)
        .toPandas()
        .set_index("relatorio")
    )
    scores = (
        store.read("publicado/previsao_sla")
        .toPandas()
        .set_index("numero")
        .probabilidade
    )
    assert (
        dashboard_pdf.loc["risk_work_queue"].set_index("rotulo").valor.to_dict()
        == (100 * scores).to_dict()
    )
    assert dashboard_pdf.n["regime_profile"].sum() == len(dated_pdf)
    assert (
        dashboard_pdf.n["theme_profile"].sum()
        == silver_pdf.descricao_resumida.map(clean_words).astype(bool).sum()
    )
    ratings_pdf = dashboard_pdf.loc["model_traffic_light"].set_index("rotulo")
    assert (
        ratings_pdf.valor.notna().all()
        and ratings_pdf.n["volume_d7"] == published_pdf.linhas["previsao_d7"]
    )
    totals_query = "SELECT horizonte, sum(real) FROM previsao_volume WHERE tipo = 'regime' GROUP BY 1"
    backtest_totals_df = (
        store.read("previsoes/volume_por_regime").groupBy("horizonte").sum("real")
    )
    assert dict(
        adhoc_sql_console(spark, load_published_inputs(store), totals_query).collect()
    ) == dict(backtest_totals_df.collect())


def test_triage_returns_null_predictions_without_training_data(spark, tables):
    new_ticket = {
        "aberto": at("2026-01-02"),
        "entrou_kpi": "SIM",
        "descricao_resumida": "Fila cheia",
    }
    assert new_ticket_triage(spark, tables(incident_feed=[new_ticket])).collect() == [
        (ticket_id(1), 1, *[None] * 6)
    ]
