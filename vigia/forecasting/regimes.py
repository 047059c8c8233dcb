"""Daily volume forecasting and model selection per regime (type of work).

Automated alerts carry little predictive signal, so naive baselines are always evaluated alongside trained models.
"""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigia.forecasting.fitting import backtest, explode_candidates, explode_horizons
from vigia.forecasting.learners import (
    Boosting,
    Candidate,
    RandomForest,
    NaiveForecaster,
    Ridge,
)
from vigia.forecasting.series import (
    KEYED_FEATURES,
    regime_series,
    regime_series_features,
    training_row_count,
)
from vigia.functions.expressions import explode_records, percent, integer_divide
from vigia.operators.metrics import (
    forecast_error,
    compute_error_metrics,
    mean_absolute_error,
)
from vigia.session import checkpoint, run_concurrently
from vigia.sources.logs import read_regimes
from vigia.sources.store import Store
from vigia.sources.tables import read_incidents

SERIES_KEYS = ["regime", "horizonte"]
TABLES = {"D+1": "previsao_d1_por_cluster", "D+7": "previsao_d7_por_cluster"}

MIN_USABLE_DAYS = 10

# Rolling-origin validation: maximum number of folds, days per fold, and minimum days of training history per fold.
FOLDS = 4
FOLD_DAYS = 30
MIN_FOLD_HISTORY = 60

# Maps each naive baseline to the column it uses as its forecast.
NAIVE_BASELINES = {
    "Naive_hoje": "qtd",
    "Naive_lag_1": "lag_1",
    "Naive_media_7d": "media_7d",
}

_HUBER_CANDIDATE = Candidate(
    Boosting(trees=200, depth=2, rate=0.03, robust=True), KEYED_FEATURES
)

# Candidates are listed in tie-breaking order.
DEMAND_CANDIDATES = {
    "ModeloGB": _HUBER_CANDIDATE,
    "Persistencia": Candidate(NaiveForecaster(), ("qtd",)),
    "Media7d": Candidate(NaiveForecaster(), ("media_7d",)),
}
CHAMPION_CANDIDATES = {
    **{
        name: Candidate(NaiveForecaster(), (column,))
        for name, column in NAIVE_BASELINES.items()
    },
    "Ridge": Candidate(Ridge(), KEYED_FEATURES),
    "GradientBoosting": Candidate(
        Boosting(trees=100, depth=4, rate=0.03), KEYED_FEATURES
    ),
    "GB_huber": _HUBER_CANDIDATE,
    "HistGB": Candidate(
        Boosting(trees=200, depth=4, rate=0.05, min_leaf=20), KEYED_FEATURES
    ),
    "RandomForest": Candidate(RandomForest(trees=300, depth=6), KEYED_FEATURES),
}
ENSEMBLE = "Ensemble"


def _fold_count() -> Column:
    available_folds = integer_divide(
        F.col("training_days") - MIN_FOLD_HISTORY, FOLD_DAYS
    )
    return F.least(available_folds, F.lit(FOLDS)).cast("int")


def _validation_error() -> Column:
    return mean_absolute_error().alias("mae_validacao")


def _numbered_days(series: DataFrame) -> DataFrame:
    """Number usable days from 1 in ``day`` per regime and horizon, and keep the last day with a null ``day``."""
    is_usable = F.expr("lag_7 IS NOT NULL AND real IS NOT NULL")
    series_window = Window.partitionBy(SERIES_KEYS)
    index_cols = {
        "day": F.when(
            is_usable, F.count_if(is_usable).over(series_window.orderBy("data"))
        ),
        "usable_days": F.count_if(is_usable).over(series_window),
        "training_days": training_row_count(F.count_if(is_usable).over(series_window)),
        "is_last": F.col("data") == F.max("data").over(series_window),
    }
    days = (
        explode_horizons(series, real="alvo")
        .withColumns(index_cols)
        .filter("day IS NOT NULL OR is_last")
    )
    return days.drop("alvo_d1", "alvo_d7")


def _is_best(tiebreak_order: Iterable[str], *partition_cols: Column) -> Column:
    """Flag the candidate with the lowest validation MAE per series, rounded so float noise cannot break ties."""
    tiebreaker = F.array_position(F.lit(list(tiebreak_order)), F.col("candidato"))
    rank_window = Window.partitionBy(*SERIES_KEYS, *partition_cols).orderBy(
        F.round("mae_validacao", 9), tiebreaker
    )
    return F.row_number().over(rank_window) == 1


def _predict_after(days: DataFrame, candidates: Mapping[str, Candidate]) -> DataFrame:
    """Train on days up to each ``cutoff`` and predict the remaining days, clipping negative predictions to zero."""
    is_training = (F.col("day") <= F.col("cutoff")).eqNullSafe(True)
    predictions = backtest(days, [*SERIES_KEYS, "cutoff"], candidates, is_training)
    return predictions.withColumn("previsto", F.greatest("previsto", F.lit(0)))


def _backtest_and_forecast(
    days: DataFrame, selected: DataFrame, candidates: Mapping[str, Candidate]
) -> DataFrame:
    """Refit each series' ``escolhido`` on the training set to backtest, and on all usable days to forecast ahead.

    ``selected`` has one row per member (``candidato``) of the selected model; member predictions are averaged.
    """
    refits = [
        {"origem": F.lit("backtest"), "cutoff": F.col("training_days")},
        {"origem": F.lit("projecao"), "cutoff": F.col("usable_days")},
    ]
    inputs = (
        days.join(selected, SERIES_KEYS)
        .select("*", explode_records(refits))
        .filter("origem = 'projecao' OR NOT is_last")
    )
    output_date = F.when(F.col("is_last"), F.date_add("data", "days_ahead")).otherwise(
        F.col("data")
    )
    forecast = F.when(
        F.col("origem") == "projecao", F.round(F.avg("previsto"))
    ).otherwise(F.avg("previsto"))
    return (
        _predict_after(inputs, candidates)
        .groupBy(*SERIES_KEYS, "origem", output_date.alias("data"), "real", "escolhido")
        .agg(forecast.alias("previsto"))
        .select(*SERIES_KEYS, "origem", "data", "real", "previsto", "escolhido")
    )


def demand_errors(forecasts: DataFrame) -> DataFrame:
    """Return the selected model and its test set error metrics for each regime and horizon."""
    return compute_error_metrics(
        forecasts.filter("origem = 'backtest'"), [*SERIES_KEYS, "escolhido"]
    )


def forecast_regime_demand(
    incidents: DataFrame, regimes: DataFrame, store: Store
) -> DataFrame:
    """Compute ``regime_demand_forecast`` for the given incidents.

    ``regimes`` maps ``numero`` to ``regime`` and can come from the label table or a new clustering run.
    """
    days = checkpoint(
        _numbered_days(regime_series(incidents, regimes)).filter(
            F.col("usable_days") >= MIN_USABLE_DAYS
        )
    )
    train_df = days.filter("day <= training_days").withColumn(
        "cutoff", training_row_count(F.col("training_days"))
    )
    selected = (
        _predict_after(
            explode_candidates(train_df, DEMAND_CANDIDATES), DEMAND_CANDIDATES
        )
        .groupBy(*SERIES_KEYS, "candidato")
        .agg(_validation_error())
        .withColumn("best", _is_best(DEMAND_CANDIDATES))
        .filter("best")
        .select(*SERIES_KEYS, "candidato", F.col("candidato").alias("escolhido"))
    )
    predictions = _backtest_and_forecast(days, checkpoint(selected), DEMAND_CANDIDATES)
    forecasts = store.save("previsoes/volume_por_regime", predictions)
    sorted_forecasts = forecasts.orderBy("regime", "data")
    export_tasks = [
        partial(
            store.export,
            f"previsoes/{name}",
            sorted_forecasts.filter(F.col("horizonte") == horizon),
        )
        for horizon, name in TABLES.items()
    ]
    run_concurrently(
        store.spark,
        [
            partial(store.report, "volume_por_regime", demand_errors(forecasts)),
            *export_tasks,
        ],
    )
    return forecasts


def regime_demand_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast daily volume per published regime, so that alert noise does not mask the manual workload.

    For each regime and horizon, a boosted model and two naive baselines are validated on the end of the training
    set, and the best is recorded in ``escolhido``. Rows with ``origem`` 'backtest' use the forecast origin date.
    One additional row, 'projecao', forecasts beyond the last exported day and uses the target date.
    """
    incidents = read_incidents(spark, data_dir)
    regimes = read_regimes(spark, data_dir)
    return forecast_regime_demand(incidents, regimes, Store(spark, out_dir))


def naive_backtests(series: DataFrame) -> DataFrame:
    """Backtest the naive baselines for each regime and horizon.

    Folds are contiguous and equal in length, so the mean per-fold MAE equals the MAE over all validation days.
    """
    baselines = explode_records(
        {"candidato": F.lit(name), "previsto": F.col(column).cast("double")}
        for name, column in NAIVE_BASELINES.items()
    )
    days_past_training = F.col("day") - F.col("training_days")
    is_validation = (days_past_training <= 0) & (
        days_past_training > -FOLD_DAYS * F.col("dobras")
    )
    return (
        _numbered_days(series)
        .select("*", _fold_count().alias("dobras"), baselines)
        .filter("dobras > 0")
        .groupBy(*SERIES_KEYS, "candidato", "dobras")
        .agg(
            F.avg(F.when(is_validation, F.abs(forecast_error()))).alias(
                "mae_validacao"
            ),
            F.avg(F.when(days_past_training > 0, F.abs(forecast_error()))).alias(
                "mae_teste"
            ),
            F.max(F.when(F.col("is_last"), F.col("previsto"))).alias("projecao"),
        )
        .withColumn("escolhido", _is_best(NAIVE_BASELINES))
        .select(
            *SERIES_KEYS,
            "candidato",
            "dobras",
            "mae_validacao",
            "mae_teste",
            "escolhido",
            "projecao",
        )
    )


def rolling_origin_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest three naive baselines per regime as a benchmark for trained models.

    The baselines predict today's count, yesterday's count or the 7-day average. Returns one row per regime, horizon
    and baseline, with its validation MAE over up to four 30-day folds at the end of the training set, its test MAE
    and its forecast from the last day. ``escolhido`` flags the baseline with the lowest validation MAE.
    """
    return naive_backtests(regime_series_features(spark, data_dir))


def _cross_validate(days: DataFrame) -> DataFrame:
    """Return the validation MAE, component models (``members``) and ``campeao`` flag per series and candidate."""
    folds = (
        days.withColumn("fold", F.explode(F.sequence(F.lit(1), _fold_count())))
        .withColumn("cutoff", F.col("training_days") - FOLD_DAYS * F.col("fold"))
        .filter(F.col("day") <= F.col("cutoff") + FOLD_DAYS)
    )
    predictions = checkpoint(
        _predict_after(
            explode_candidates(folds, CHAMPION_CANDIDATES), CHAMPION_CANDIDATES
        )
    )
    scores = predictions.groupBy(*SERIES_KEYS, "candidato").agg(
        _validation_error(), F.array("candidato").alias("members")
    )
    best_by_type = scores.withColumn(
        "best", _is_best(CHAMPION_CANDIDATES, F.col("candidato").isin(*NAIVE_BASELINES))
    )
    ensemble_scores = (
        predictions.join(
            best_by_type.filter("best"), [*SERIES_KEYS, "candidato"], "left_semi"
        )
        .groupBy(*SERIES_KEYS, "data", "real")
        .agg(
            F.avg("previsto").alias("previsto"),
            F.collect_list("candidato").alias("members"),
        )
        .groupBy(SERIES_KEYS)
        .agg(
            F.lit(ENSEMBLE).alias("candidato"),
            _validation_error(),
            F.first("members").alias("members"),
        )
    )
    return scores.union(ensemble_scores).withColumn(
        "campeao", _is_best([*CHAMPION_CANDIDATES, ENSEMBLE])
    )


def select_champions(series: DataFrame, store: Store) -> DataFrame:
    """Compute ``forecast_champion_selection`` for rows from ``regime_series``."""
    days = checkpoint(_numbered_days(series).filter(_fold_count() > 0))
    cv_results = checkpoint(_cross_validate(days))
    member_cols = [
        F.col("candidato").alias("escolhido"),
        F.explode("members").alias("candidato"),
    ]
    champions = cv_results.filter("campeao").select(*SERIES_KEYS, *member_cols)
    forecasts = checkpoint(_backtest_and_forecast(days, champions, CHAMPION_CANDIDATES))
    for forecast_type in ("backtest", "projecao"):
        export_df = forecasts.filter(F.col("origem") == forecast_type)
        store.export(
            f"previsoes/campeoes_{forecast_type}",
            export_df.orderBy(*SERIES_KEYS, "data"),
        )
    test_mae = demand_errors(forecasts).selectExpr(
        *SERIES_KEYS, "escolhido AS candidato", "mae AS mae_teste"
    )
    persistence_forecasts = days.filter("day > training_days").withColumn(
        "previsto", F.col("qtd")
    )
    persistence_mae = persistence_forecasts.groupBy(SERIES_KEYS).agg(
        mean_absolute_error().alias("mae_persistencia")
    )
    return (
        cv_results.drop("members")
        .join(test_mae, [*SERIES_KEYS, "candidato"], "left")
        .join(persistence_mae, SERIES_KEYS)
        .withColumn(
            "ganho_pct",
            percent(F.col("mae_persistencia") - F.col("mae_teste"), "mae_persistencia"),
        )
    )


def forecast_champion_selection(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Select and test each regime's champion from the naive baselines, trained models and their ensemble.

    Returns one row per regime, horizon and candidate with its rolling-origin validation MAE. Only the champion is
    evaluated on the held-out test set, so its test MAE and improvement over the persistence baseline are free of
    selection bias. Exports the champion's backtest and its forecast beyond the last day.
    """
    return select_champions(
        regime_series_features(spark, data_dir), Store(spark, out_dir)
    )
