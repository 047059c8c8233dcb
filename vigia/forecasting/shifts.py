"""Forecast incident volume per six-hour shift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.forecasting.fitting import (
    apply_models,
    fit_models,
    explode_candidates,
    rounded_forecast,
)
from vigia.forecasting.learners import (
    Boosting,
    Candidate,
    RandomForest,
    NaiveForecaster,
)
from vigia.forecasting.series import shift_series
from vigia.operators.metrics import compute_error_metrics
from vigia.session import checkpoint, run_concurrently
from vigia.sources.store import Store
from vigia.sources.tables import read_incidents

WEEK_FEATURES = (
    "lag_1",
    "lag_7",
    "media_7d",
    "mes",
    "dia_semana",
    "fim_de_semana",
    "turno_code",
)
FORTNIGHT_FEATURES = (*WEEK_FEATURES, "lag_14", "media_14d")

_HUBER_BOOSTING = Boosting(trees=200, depth=2, rate=0.03, robust=True)
CANDIDATES = {
    "GradientBoosting_base": Candidate(_HUBER_BOOSTING, WEEK_FEATURES),
    "GradientBoosting_plus": Candidate(_HUBER_BOOSTING, FORTNIGHT_FEATURES),
    "RandomForest_plus": Candidate(
        RandomForest(trees=300, depth=8), FORTNIGHT_FEATURES
    ),
    "HistGradientBoosting_plus": Candidate(
        Boosting(trees=200, depth=4, rate=0.04, min_leaf=20), FORTNIGHT_FEATURES
    ),
    "Baseline_lag_1": Candidate(NaiveForecaster(), ("lag_1",)),
}


def predict_shift_volume(models: DataFrame, series: DataFrame) -> DataFrame:
    """Score rows from ``shift_series`` with each of the saved ``models``."""
    predictions = apply_models(
        models, explode_candidates(series, CANDIDATES), [], CANDIDATES
    )
    return predictions.withColumn("previsto", F.greatest("previsto", F.lit(0)))


def forecast_shift_volume(incidents: DataFrame, store: Store) -> DataFrame:
    """Evaluate candidates on the test set, save all error metrics and the best model, and return its forecasts."""
    series = checkpoint(shift_series(incidents).withColumnRenamed("qtd", "real"))
    models = checkpoint(
        fit_models(
            explode_candidates(series.filter("conjunto = 'treino'"), CANDIDATES),
            [],
            CANDIDATES,
        )
    )
    predictions = checkpoint(
        predict_shift_volume(models, series.filter("conjunto = 'teste'"))
    )
    metrics = store.report(
        "candidatos_turno", compute_error_metrics(predictions, ["candidato"])
    )
    best_candidate = metrics.agg(
        F.min_by("candidato", F.struct("mae", "rmse", "candidato"))
    ).first()[0]
    best_predictions = predictions.filter(F.col("candidato") == best_candidate)
    forecasts = best_predictions.select(
        "data", "turno", "real", rounded_forecast(), F.col("candidato").alias("modelo")
    )
    run_concurrently(
        store.spark,
        [
            lambda: store.save(
                "modelos/volume_turno",
                models.filter(F.col("candidato") == best_candidate),
            ),
            lambda: store.save("previsoes/volume_turno", forecasts),
            lambda: store.report(
                "volume_turno", compute_error_metrics(best_predictions, ["turno"])
            ),
            lambda: store.export(
                "previsoes/previsao_turno", forecasts.orderBy("data", "turno_code")
            ),
        ],
    )
    return forecasts


def shift_volume_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast incident volume per six-hour shift, for staff planning.

    Compares several tree models and a previous-day baseline on the last 20% of shifts. Returns the best model's
    name and forecast for each test shift. Saves error metrics for all candidates, the best model, its per-shift
    error metrics and a CSV of its forecasts.
    """
    return forecast_shift_volume(read_incidents(spark, data_dir), Store(spark, out_dir))
