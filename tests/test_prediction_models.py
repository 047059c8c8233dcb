from itertools import islice, product
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests.brute_force import auc, is_about_a_fifth, run_reference_sql
from tests.support import at, column
from vigia.models.assignment import (
    LabelClassifier,
    assign_regimes,
    assign_themes,
    regime_assignment,
    theme_assignment,
)
from vigia.models.duration import (
    DurationModels,
    duration_model,
    duration_model_benchmark,
)
from vigia.models.training import stratified_split_balance
from vigia.sources.tables import read_incidents, read_table
from vigia.warehouse.silver import read_silver

ELIGIBLE = {"entrou_kpi": "SIM", "aberto": at("2025-12-01 10:00")}


def test_stratified_split_balances_class_weights_and_undersamples(
    spark, medium_dir, many_partitions
):
    split_pdf = stratified_split_balance(spark, medium_dir).toPandas()
    train_pdf = split_pdf[split_pdf.conjunto == "treino"]
    test_pdf = split_pdf[split_pdf.conjunto == "teste"]
    assert sorted(split_pdf.numero) == sorted(
        run_reference_sql("silver_incidents", medium_dir)
        .query("entrou_kpi == 'SIM'")
        .numero
    )
    assert all(
        is_about_a_fifth(class_pdf.conjunto == "teste")
        for _, class_pdf in split_pdf.groupby("classe")
    )
    assert list(train_pdf.groupby("classe").peso.sum()) == approx(
        [len(train_pdf) / 2] * 2
    )
    assert (
        list(train_pdf.groupby("classe").subamostra.sum())
        == [train_pdf.classe.sum()] * 2
    )
    assert test_pdf.peso.isna().all() and not test_pdf.subamostra.any()


@pytest.mark.slow
def test_duration_models_outperform_mean_baseline(spark, medium_dir, store):
    predictions_pdf = duration_model(spark, medium_dir, store.root).toPandas()
    train_pdf = predictions_pdf[predictions_pdf.conjunto == "treino"]
    test_pdf = predictions_pdf[predictions_pdf.conjunto == "teste"]
    model_mae = abs(
        np.log1p(test_pdf.duracao_prevista) - np.log1p(test_pdf.duracao_real)
    ).mean()
    baseline_mae = abs(
        np.log1p(train_pdf.duracao_real).mean() - np.log1p(test_pdf.duracao_real)
    ).mean()
    abs_error_seconds = abs(test_pdf.duracao_prevista - test_pdf.duracao_real)
    metrics = store.read("metricas/duracao").first()
    assert is_about_a_fifth(predictions_pdf.conjunto == "teste")
    assert metrics.mae == approx(model_mae) and model_mae < 0.95 * baseline_mae
    assert metrics.erro_mediano_h == approx(abs_error_seconds.median() / 3600)
    assert metrics.pct_ate_30min == approx(100 * (abs_error_seconds <= 1800).mean())

    benchmark_pdf = (
        duration_model_benchmark(spark, medium_dir).toPandas().set_index("modelo")
    )
    assert (benchmark_pdf.mae["floresta"], benchmark_pdf.mae["media"]) == approx(
        (model_mae, baseline_mae)
    )
    assert (
        benchmark_pdf.mae["boosting"] < 0.95 * baseline_mae
        and benchmark_pdf.r2["media"] <= 0
    )
    assert list(benchmark_pdf.sort_values("mae").posicao) == [1, 2, 3, 4]
    assert set(zip(benchmark_pdf.incidentes, benchmark_pdf.n_teste)) == {
        (len(predictions_pdf), len(test_pdf))
    }


def test_fitted_and_reloaded_models_predict_constant_duration(spark, tables, store):
    input_dir = tables(
        incidents=[{**ELIGIBLE, "duracao": 600}] * 12
        + [{"duracao": 5}, {**ELIGIBLE, "duracao": -1}]
    )
    assert column(
        duration_model(spark, input_dir, store.root), "duracao_prevista"
    ) == approx([600] * 12)
    new_incidents_df = read_silver(
        spark, tables(incidents=[{**ELIGIBLE, "produto": "unseen"}])
    )
    assert column(
        DurationModels.load(store).predict(new_incidents_df), "floresta"
    ) == approx([np.log1p(600)])


def assert_min_accuracy(predictions_pdf, label_col, accuracy):
    labelled_pdf = predictions_pdf[predictions_pdf[label_col].notna()]
    test_pdf = labelled_pdf[labelled_pdf.conjunto == "teste"]
    assert (
        (predictions_pdf.conjunto == "sem_rotulo") == predictions_pdf[label_col].isna()
    ).all()
    assert is_about_a_fifth(labelled_pdf.conjunto == "teste")
    assert set(predictions_pdf[f"{label_col}_previsto"]) <= set(
        labelled_pdf[labelled_pdf.conjunto == "treino"][label_col]
    )
    assert (test_pdf[label_col] == test_pdf[f"{label_col}_previsto"]).mean() >= accuracy


def test_theme_classifier_trains_and_labels_new_incidents(
    spark, medium_dir, store, tables
):
    assert_min_accuracy(
        theme_assignment(spark, medium_dir, store.root).toPandas(), "tema", accuracy=0.7
    )
    titles = [
        "Filesystem nearly full",
        " FILESYSTEM NEARLY FULL ",
        "ﬁlesystem nearly full",
        None,
        "",
    ]
    new_incidents_df = read_incidents(
        spark, tables(incidents=[{"descricao_resumida": title} for title in titles])
    )
    themes = column(assign_themes(new_incidents_df, store), "tema_previsto")
    assert (
        themes[0] == themes[1] == themes[2] != themes[3] == themes[4]
        and None not in themes
    )


def test_label_assignment_is_lazily_evaluated(spark):
    rows = [("1", ["fila", "fila"], 1), ("2", ["rede"], 2), ("3", ["rede", "lenta"], 2)]
    labelled_df = spark.createDataFrame(
        rows, "numero string, words array<string>, tema int"
    )
    classifier = LabelClassifier.fit(labelled_df, "tema", F.col("words"))
    assert column(classifier.assign(labelled_df, F.col("words")), "tema_previsto") == [
        1,
        2,
        2,
    ]
    lazy_df = classifier.assign(
        labelled_df, F.expr("if(tema > 1, words, raise_error('was scored'))")
    )
    with pytest.raises(Exception, match="was scored"):
        lazy_df.collect()


def test_theme_classifier_scales_to_1400_classes(spark, tables):
    words = [
        "".join(letters) for letters in islice(product(ascii_lowercase, repeat=3), 1400)
    ] * 8
    incidents = [{"descricao_resumida": f"falha {word}"} for word in words]
    input_dir = tables(
        incidents=incidents,
        theme_labels=[{"tema": index % 1400} for index in range(len(words))],
    )
    assert theme_assignment(spark, input_dir).where(
        "tema = tema_previsto"
    ).count() == len(words)


def test_regime_classifier_trains_and_labels_new_incidents(
    spark, medium_dir, awkward_dir, store
):
    predictions_pdf = regime_assignment(spark, medium_dir, store.root).toPandas()
    assert_min_accuracy(predictions_pdf, "regime", accuracy=0.75)
    new_predictions_df = assign_regimes(read_silver(spark, awkward_dir), store)
    assert set(column(new_predictions_df, "regime_previsto")) <= set(
        predictions_pdf.regime.dropna()
    )
