"""Feature and model selection experiments for the total daily volume forecast."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigia.forecasting.daily import FEATURES, MODELS
from vigia.forecasting.fitting import (
    apply_models,
    backtest,
    fit_models,
    explode_candidates,
    explode_horizons,
)
from vigia.forecasting.learners import (
    Boosting,
    Candidate,
    RandomForest,
    NaiveForecaster,
    Ridge,
)
from vigia.forecasting.series import daily_series
from vigia.functions.expressions import first_match, percent
from vigia.operators.metrics import compute_error_metrics
from vigia.session import checkpoint
from vigia.sources.tables import read_incidents

EXTRA_FEATURES = ("lag_2", "media_3d", "media_14d", "media_30d", "trend_7_30", "std_7d")
ALL_FEATURES = (
    "qtd",
    *FEATURES,
    *EXTRA_FEATURES,
    "lag_14",
    "lag_30",
    "variacao_1d",
    "variacao_7d",
    "dia_semana",
)

FEATURE_SETS = {
    "base": FEATURES,
    "sem_mes": tuple(name for name in FEATURES if name != "mes"),
    **{name: (*FEATURES, name) for name in EXTRA_FEATURES},
}

BASELINE = "persistencia"
LEARNERS = {
    BASELINE: Candidate(NaiveForecaster(), ("qtd",)),
    "media_7d": Candidate(NaiveForecaster(), ("media_7d",)),
    "ridge": Candidate(Ridge(), FEATURES),
    "floresta": Candidate(RandomForest(trees=200, depth=6), FEATURES),
    "boosting_d1": MODELS["D+1"],
    "boosting_d7": MODELS["D+7"],
    "boosting_robusto": Candidate(
        Boosting(trees=200, depth=2, rate=0.03, robust=True), FEATURES
    ),
}


def target_correlations(series: DataFrame) -> DataFrame:
    """Compute ``forecast_feature_correlations`` for rows from ``daily_series``."""
    long_df = explode_horizons(series, real="target").unpivot(
        ["horizonte", "real"], list(ALL_FEATURES), "atributo", "value"
    )
    has_variance = (F.min("value") < F.max("value")) & (F.min("real") < F.max("real"))
    coefficient = F.try_divide(
        F.covar_pop("value", "real"), F.stddev_pop("value") * F.stddev_pop("real")
    )
    return long_df.groupBy("horizonte", "atributo").agg(
        F.count("*").alias("dias"),
        F.when(has_variance, coefficient).alias("correlacao"),
    )


def forecast_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each daily series feature with the D+1 and D+7 targets, for feature selection.

    Returns one row per horizon and feature with the Pearson correlation, or null if either variable is constant.
    Uses only the training set, so feature selection does not leak test data into the backtest.
    """
    return target_correlations(
        daily_series(read_incidents(spark, data_dir)).filter("conjunto = 'treino'")
    )


def compare_feature_sets(incidents: DataFrame) -> DataFrame:
    """Compute ``forecast_feature_study`` for the given incidents."""
    variants = {
        name: Candidate(MODELS["D+1"].learner, features)
        for name, features in FEATURE_SETS.items()
    }
    series = checkpoint(daily_series(incidents).withColumnRenamed("target_d1", "real"))
    train_df = series.filter("conjunto = 'treino'")
    test_df = series.filter("conjunto = 'teste'")
    models = checkpoint(
        fit_models(explode_candidates(train_df, variants), [], variants)
    )
    metrics = compute_error_metrics(
        apply_models(models, explode_candidates(test_df, variants), [], variants),
        ["candidato"],
    )
    feature_names = first_match(
        (F.col("candidato") == name, F.lit(list(cols)))
        for name, cols in FEATURE_SETS.items()
    )
    return (
        models.select(
            "candidato",
            F.inline(F.arrays_zip(feature_names, "importances")).alias(
                "atributo", "importancia"
            ),
        )
        .withColumn("dias_treino", train_df.agg(F.count("*")).scalar())
        .join(
            metrics.selectExpr("candidato", "n AS dias_teste", "mae", "rmse"),
            "candidato",
        )
        .withColumnRenamed("candidato", "variante")
    )


def forecast_feature_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a feature ablation study on the D+1 model, adding or removing one feature at a time.

    Returns one row per feature set (``variante``) and feature. ``importancia`` is the feature's share of the
    training error reduction. Each feature set's test error metrics are repeated on all of its rows.
    """
    return compare_feature_sets(read_incidents(spark, data_dir))


def compare_learners(incidents: DataFrame) -> DataFrame:
    """Compute ``daily_model_benchmark`` for the given incidents."""
    inputs = explode_candidates(
        explode_horizons(checkpoint(daily_series(incidents)), real="target"), LEARNERS
    )
    predictions = backtest(
        inputs, ["horizonte"], LEARNERS, is_training=F.col("conjunto") == "treino"
    )
    metrics = compute_error_metrics(
        predictions.withColumnRenamed("candidato", "modelo"), ["horizonte", "modelo"]
    )
    horizon_window = Window.partitionBy("horizonte")
    baseline_mae = F.max(F.when(F.col("modelo") == BASELINE, F.col("mae"))).over(
        horizon_window
    )
    return metrics.withColumns(
        {
            "ganho_pct": percent(baseline_mae - F.col("mae"), baseline_mae),
            "posicao": F.row_number().over(
                horizon_window.orderBy(F.round("mae", 9), "modelo")
            ),
        }
    )


def daily_model_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark the daily volume models against alternatives and naive baselines on the same chronological split.

    Returns one row per horizon and ``LEARNERS`` entry, with its test error metrics and rank. ``ganho_pct`` is the
    MAE improvement over the persistence baseline (today's count), and is negative if the model performs worse.
    """
    return compare_learners(read_incidents(spark, data_dir))
