from datetime import timedelta

import numpy as np
import pandas as pd
from pytest import approx

from tests.brute_force import run_reference_sql
from tests.support import assert_same_rows, at, column, collect_rows
from vigia.domain import HORIZONS
from vigia.forecasting import daily, priorities, regimes, shifts, studies
from vigia.forecasting.series import daily_series, shift_series
from vigia.sources.tables import read_incidents


def mae(predicted, actual):
    return np.abs(np.asarray(predicted) - np.asarray(actual)).mean()


def fit_and_predict(candidate, train, test, target):
    features = list(candidate.features)
    train = train.sort_values([*features, target])
    model = candidate.learner.fit(
        train[features].to_numpy(float), train[target].to_numpy(float)
    )
    return model.predict(test[features].to_numpy(float)).clip(0)


def regime_splits(data_dir):
    """Yield each (regime, horizon) key with its target column, training set, test set and latest row."""
    for regime, series in (
        run_reference_sql("regime_series_features", data_dir)
        .sort_values("data")
        .groupby("regime")
    ):
        for horizon, days_ahead in HORIZONS.items():
            valid_rows = series.dropna(subset=["lag_7", f"alvo_d{days_ahead}"])
            split_index = len(valid_rows) * 4 // 5
            yield (regime, horizon), f"alvo_d{days_ahead}", valid_rows[
                :split_index
            ], valid_rows[split_index:], series.tail(1)


def make_daily_incidents(num_days, step=1, **values):
    return [
        {"aberto": at("2025-02-01 10:00") + timedelta(days=step * day), **values}
        for day in range(num_days)
    ]


def test_daily_forecast_beats_mean_baseline_and_matches_reloaded_model(
    spark, medium_dir, store
):
    forecasts_df = daily.daily_volume_forecast(spark, medium_dir, store.root)
    series = run_reference_sql("daily_series_features", medium_dir).sort_values("data")
    train = series[series.conjunto == "treino"]
    test = series[series.conjunto == "teste"]
    metrics = store.read("metricas/volume_diario").toPandas().set_index("horizonte")
    for horizon, group in (
        forecasts_df.orderBy("data_base").toPandas().groupby("horizonte")
    ):
        target = f"target_d{HORIZONS[horizon]}"
        assert (list(group.data_base), list(group.real)) == (
            list(test.data),
            list(test[target]),
        )
        assert mae(group.previsto, group.real) < 0.7 * mae(
            train[target].mean(), group.real
        )
        assert metrics.mae[horizon] == approx(mae(group.previsto, group.real))
        assert store.read_export(f"previsoes/{daily.TABLES[horizon]}").count() == len(
            test
        )
    test_df = daily_series(read_incidents(spark, medium_dir)).where(
        "conjunto = 'teste'"
    )
    reloaded_forecasts_df = daily.predict_daily_volume(
        store.read("modelos/volume_diario"), test_df
    )
    assert_same_rows(collect_rows(reloaded_forecasts_df), collect_rows(forecasts_df))


def test_target_date_skips_days_without_incidents(spark, tables):
    forecasts = daily.daily_volume_forecast(
        spark, tables(incidents=make_daily_incidents(45, step=2))
    ).collect()
    assert {
        (row.horizonte, (row.data_alvo - row.data_base).days, row.previsto)
        for row in forecasts
    } == {
        ("D+1", 2, 1),
        ("D+7", 14, 1),
    }


def test_empty_training_set_returns_no_forecast(spark, tables):
    input_dir = tables(incidents=make_daily_incidents(38))
    assert daily.daily_volume_forecast(spark, input_dir).isEmpty()
    assert studies.forecast_feature_study(spark, input_dir).isEmpty()


def test_feature_study_refits_each_variant(spark, medium_dir):
    study = studies.forecast_feature_study(spark, medium_dir).toPandas()
    series = run_reference_sql("daily_series_features", medium_dir)
    train = series[series.conjunto == "treino"]
    test = series[series.conjunto == "teste"]
    assert len(study) == 45
    assert study.groupby("variante").importancia.sum().to_numpy() == approx(1)
    assert set(zip(study.dias_treino, study.dias_teste)) == {(len(train), len(test))}
    base_predictions = fit_and_predict(daily.MODELS["D+1"], train, test, "target_d1")
    assert study[study.variante == "base"].mae.to_numpy() == approx(
        mae(base_predictions, test.target_d1)
    )


def test_outlook_trains_on_full_history_and_forecasts_future_dates(spark, tables):
    start_time = at("2025-02-01 10:00")
    weekly_ramp = [
        {"aberto": start_time + timedelta(days=day)}
        for day in range(70)
        for _ in range(1 + day % 7)
    ]
    outlook_df = daily.daily_volume_outlook(
        spark, tables(incidents=[*weekly_ramp, {"aberto": None}])
    )
    last_date = start_time.date() + timedelta(days=69)
    assert outlook_df.orderBy("horizonte").collect() == [
        ("D+1", last_date, last_date + timedelta(days=1), 1, 4, -75),
        ("D+7", last_date, last_date + timedelta(days=7), 7, 4, 75),
    ]


def test_outlook_zero_fills_days_without_incidents(spark, tables):
    days = [at("2025-01-06 10:00") + timedelta(days=day) for day in range(7 * 20)]
    counts_by_weekday = [50, 10, 10, 10, 10, 0, 0]
    input_dir = tables(
        incidents=[
            {"aberto": day}
            for day in days
            for _ in range(counts_by_weekday[day.weekday()])
        ]
    )
    saturday, friday = (
        daily.daily_volume_outlook(spark, input_dir).orderBy("horizonte").collect()
    )
    assert (saturday.data_alvo.weekday(), friday.data_alvo.weekday()) == (5, 4)
    assert (saturday.previsto, friday.previsto) == approx((0, 10), abs=1)


def test_models_are_benchmarked_against_persistence_baseline(spark, awkward_dir):
    ranking = studies.daily_model_benchmark(spark, awkward_dir).toPandas()
    series = run_reference_sql("daily_series_features", awkward_dir)
    train = series[series.conjunto == "treino"]
    test = series[series.conjunto == "teste"]
    assert len(ranking) == len(HORIZONS) * len(studies.LEARNERS)
    for horizon, group in ranking.set_index("modelo").groupby("horizonte"):
        target = f"target_d{HORIZONS[horizon]}"
        for name, candidate in studies.LEARNERS.items():
            assert group.mae[name] == approx(
                mae(fit_and_predict(candidate, train, test, target), test[target])
            )
        assert list(group.ganho_pct) == approx(
            list(100 * (1 - group.mae / mae(test.qtd, test[target])))
        )
        assert group.sort_values("posicao").mae.round(9).is_monotonic_increasing


def test_shift_forecast_selects_candidate_with_lowest_mae(spark, medium_dir, store):
    forecasts = shifts.shift_volume_forecast(spark, medium_dir, store.root).toPandas()
    test = (
        run_reference_sql("shift_series_features", medium_dir)
        .query("conjunto == 'teste'")
        .merge(forecasts, how="outer")
    )
    assert (test.real == test.qtd).all()
    assert mae(test.previsto, test.qtd) < mae(test.lag_1, test.qtd)
    metrics = store.read("metricas/candidatos_turno").toPandas().set_index("candidato")
    assert metrics.mae["Baseline_lag_1"] == approx(mae(test.lag_1, test.qtd))
    assert set(forecasts.modelo) == {metrics.mae.idxmin()}
    test_df = shift_series(read_incidents(spark, medium_dir)).where(
        "conjunto = 'teste'"
    )
    reloaded_forecasts = shifts.predict_shift_volume(
        store.read("modelos/volume_turno"), test_df
    ).toPandas()
    assert mae(reloaded_forecasts.previsto, reloaded_forecasts.qtd) == approx(
        metrics.mae.min()
    )
    assert store.read("metricas/volume_turno").count() == 4


def test_regime_demand_selects_model_then_backtests_and_projects(
    spark, medium_dir, store
):
    forecasts = (
        regimes.regime_demand_forecast(spark, medium_dir, store.root)
        .orderBy("data")
        .toPandas()
    )
    forecast_groups = forecasts.groupby(["regime", "horizonte"])
    for key, target, train, test, latest_row in regime_splits(medium_dir):
        inner_train, validation = (
            train[: len(train) * 4 // 5],
            train[len(train) * 4 // 5 :],
        )
        validation_mae = {
            name: mae(
                fit_and_predict(candidate, inner_train, validation, target),
                validation[target],
            )
            for name, candidate in regimes.DEMAND_CANDIDATES.items()
        }
        group = forecast_groups.get_group(key)
        best_name = min(validation_mae, key=validation_mae.get)
        backtest = fit_and_predict(
            regimes.DEMAND_CANDIDATES[best_name], train, test, target
        )
        projection = fit_and_predict(
            regimes.DEMAND_CANDIDATES[best_name],
            pd.concat([train, test]),
            latest_row,
            target,
        )
        assert set(group.escolhido) == {best_name}
        assert list(group.origem) == ["backtest"] * len(test) + ["projecao"]
        assert list(group.data) == [
            *test.data,
            latest_row.data.item() + timedelta(days=HORIZONS[key[1]]),
        ]
        assert list(group.previsto) == approx([*backtest, round(projection[0])])
    assert store.read("metricas/volume_por_regime").count() == len(forecast_groups)


def test_regime_forecast_requires_ten_valid_days(spark, tables):
    input_dir = tables(
        incidents=make_daily_incidents(18), regime_labels=[{"regime": "Rotina"}] * 18
    )
    forecasts = regimes.regime_demand_forecast(spark, input_dir).collect()
    assert [(row.horizonte, row.escolhido, row.previsto) for row in forecasts] == [
        ("D+1", "ModeloGB", 1.0)
    ] * 3


def test_champion_is_selected_by_cross_validation_and_evaluated_on_holdout(
    spark, medium_dir, store
):
    ranking = regimes.forecast_champion_selection(
        spark, medium_dir, store.root
    ).toPandas()
    baseline_metrics = (
        run_reference_sql("rolling_origin_baselines", medium_dir)
        .set_index(["regime", "horizonte", "candidato"])
        .sort_index()
    )
    for key, target, train, test, _ in regime_splits(medium_dir):
        group = (
            ranking.groupby(["regime", "horizonte"])
            .get_group(key)
            .set_index("candidato")
        )
        cv_mae = group.mae_validacao
        baselines = list(regimes.NAIVE_BASELINES)
        folds = [
            (train[: -30 * fold], train[-30 * fold :][:30]) for fold in range(1, 5)
        ]
        candidate = regimes.CHAMPION_CANDIDATES["Ridge"]
        ridge_maes = [
            mae(
                fit_and_predict(candidate, fold_train, fold_val, target),
                fold_val[target],
            )
            for fold_train, fold_val in folds
        ]
        assert len(group) == 9
        assert cv_mae["Ridge"] == approx(np.mean(ridge_maes))
        assert list(cv_mae[baselines]) == approx(
            list(baseline_metrics.loc[key].mae_validacao[baselines])
        )
        assert (
            cv_mae["Ensemble"]
            <= (cv_mae[baselines].min() + cv_mae.drop([*baselines, "Ensemble"]).min())
            / 2
            + 1e-9
        )
        assert (
            list(group.index[group.campeao])
            == list(group.mae_teste.dropna().index)
            == [cv_mae.idxmin()]
        )
        assert group.mae_persistencia.to_numpy() == approx(mae(test.qtd, test[target]))
        assert group.ganho_pct.max() == approx(
            100 * (1 - group.mae_teste.max() / group.mae_persistencia.max())
        )
    assert (
        store.read_export("previsoes/campeoes_projecao").count()
        == ranking.campeao.sum()
    )


def test_priority_forecast_beats_mean_baseline(spark, medium_dir):
    forecasts = priorities.priority_volume_forecast(spark, medium_dir).toPandas()
    counts = run_reference_sql("gold_kpi_priority_daily", medium_dir).astype(
        {"data_referencia": "datetime64[ns]"}
    )
    baseline_errors = []
    for (priority, horizon), group in forecasts.sort_values("data_base").groupby(
        ["prioridade", "horizonte"]
    ):
        priority_counts = counts[
            (counts.prioridade == priority) & (counts.data_referencia >= "2025-01-01")
        ]
        series = (
            priority_counts.set_index("data_referencia")
            .sort_index()
            .total_incidentes.asfreq("D", fill_value=0)
        )
        targets = series.shift(-HORIZONS[horizon])[7:-7]
        train = targets[: len(targets) * 4 // 5]
        test = targets[len(targets) * 4 // 5 :]
        assert (list(group.data_base), list(group.real)) == (
            list(test.index.date),
            list(test),
        )
        baseline_errors += list(abs(test - train.mean()))
    assert mae(forecasts.previsto, forecasts.real) < np.mean(baseline_errors)


def test_priorities_with_insufficient_history_are_skipped_and_reported(
    spark, tables, store
):
    input_dir = tables(
        incidents=make_daily_incidents(54, prioridade="3 - Média")
        + make_daily_incidents(53, prioridade="2 - Alta")
    )
    forecasts_df = priorities.priority_volume_forecast(spark, input_dir, store.root)
    assert column(forecasts_df, "prioridade", "data_base") == ["3 - Média"] * 16
    skipped = dict(store.read("metricas/prioridades_ignoradas").collect())
    assert skipped == {
        "1 - Crítica": 0,
        "2 - Alta": 39,
        "4 - Baixa": 0,
        "5 - Muito Baixa": 0,
    }
