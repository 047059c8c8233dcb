"""Predict incident duration from the features known at opening time.

Durations range from seconds to months, so all models are trained and evaluated on ``real = ln(1 + duracao)``.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.domain import PRIORITIES, SEED
from vigia.functions.calendar import weekend_flag
from vigia.functions.expressions import lookup, or_zero, percent_where
from vigia.functions.incident import holdout
from vigia.models.encoding import TargetEncodings, fold, with_feature_vector
from vigia.models.training import IS_TEST, IS_TRAINING, for_many_passes
from vigia.operators.joins import join_skewed
from vigia.operators.metrics import compute_error_metrics
from vigia.operators.quantiles import exact_quantiles
from vigia.operators.ranking import top
from vigia.session import checkpoint, ensure_parallelism, run_concurrently
from vigia.sources.store import Store
from vigia.warehouse.silver import read_silver

# These and ``_numeric_features`` are the only model inputs.
CATEGORICAL_FEATURES = ("produto", "categoria", "grupo_designado")

MODEL_NAME = "modelos/duracao"
FOREST_DEPTH = 7
OFFICE_HOURS = (8, 17)
TOLERANCES_MINUTES = (15, 30, 60, 120)


def _numeric_features() -> list[Column]:
    return [
        # Nonstandard priorities default to the middle rank.
        lookup(
            "prioridade",
            {label: rank for rank, label in enumerate(PRIORITIES, start=1)},
            3,
        ),
        F.hour("aberto"),
        weekend_flag("aberto"),
        (~F.hour("aberto").between(*OFFICE_HOURS)).cast("int"),
        F.col("aberto_por").eqNullSafe("Monitoramento").cast("int"),
        F.col("tem_pai"),
    ]


def build_random_forest(max_depth: int) -> RandomForestRegressor:
    return RandomForestRegressor(
        numTrees=200, maxDepth=max_depth, minInstancesPerNode=5, seed=SEED
    )


@dataclass(frozen=True)
class DurationModels:
    """Named regressors that share a target encoding. Each predicts the offset from the training ``mean``."""

    codes: TargetEncodings
    mean: float
    names: list[str]
    regressors: PipelineModel

    @classmethod
    def fit(cls, train_df: DataFrame, estimators: Mapping[str, Estimator]) -> Self:
        """Fit the estimators, aggregating rows with identical inputs into weighted means (equivalent for least squares).

        Rows are aggregated per fold; otherwise a bootstrap sample could omit a common input entirely.
        """
        encodings = TargetEncodings.fit(train_df, CATEGORICAL_FEATURES, "real")
        aggregated = for_many_passes(
            encodings.encode(train_df, _numeric_features(), for_training=True)
            .groupBy("inputs", fold().alias("fold"))
            .agg(F.round(F.avg("real"), 9).alias("real"), F.count("*").alias("peso")),
            ["inputs", "fold"],
        )
        mean = aggregated.selectExpr("round(sum(real * peso) / sum(peso), 9)").first()[
            0
        ]
        if mean is None:
            return cls(encodings, 0.0, list(estimators), PipelineModel([]))
        centred = with_feature_vector(aggregated).withColumn(
            "label", F.col("real") - mean
        )
        fit_tasks = [
            partial(estimator.setWeightCol("peso").setPredictionCol(name).fit, centred)
            for name, estimator in estimators.items()
        ]
        return cls(
            encodings,
            mean,
            list(estimators),
            PipelineModel(run_concurrently(train_df.sparkSession, fit_tasks)),
        )

    @classmethod
    def load(cls, store: Store) -> Self:
        model_path = store.path(MODEL_NAME)
        metadata = store.notes(MODEL_NAME)
        encodings = TargetEncodings(
            CATEGORICAL_FEATURES, store.spark.read.parquet(f"{model_path}/codigos")
        )
        return cls(
            encodings,
            metadata["mean"],
            metadata["names"],
            PipelineModel.load(f"{model_path}/regressores"),
        )

    def save(self, store: Store) -> None:
        artifacts = {"codigos": self.codes.table, "regressores": self.regressors}
        store.save_model(MODEL_NAME, artifacts, mean=self.mean, names=self.names)

    def predict(self, silver: DataFrame) -> DataFrame:
        """Add one predicted log-duration column per regressor to silver rows that have an opening time.

        There are far fewer distinct inputs than incidents, so each is scored once and joined back.
        """
        if not self.regressors.stages:
            return silver.withColumns(dict.fromkeys(self.names, F.lit(self.mean)))
        encoded = self.codes.encode(silver, _numeric_features())
        distinct_inputs = with_feature_vector(
            ensure_parallelism(
                checkpoint(encoded.select("inputs").distinct()), "inputs"
            )
        )
        log_durations = [(F.col(name) + self.mean).alias(name) for name in self.names]
        predictions = self.regressors.transform(distinct_inputs).select(
            "inputs", *log_durations
        )
        return join_skewed(encoded, predictions, "inputs").drop("inputs")


def build_duration_dataset(silver: DataFrame) -> DataFrame:
    """Return incidents with a valid duration, adding the log-duration ``real`` and the train/test split."""
    valid_df = silver.filter("aberto IS NOT NULL AND duracao >= 0")
    return valid_df.withColumns({"real": F.log1p("duracao"), "conjunto": holdout()})


def compute_prediction_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with log-scale errors, the median error in hours and the percentage within each tolerance."""
    errors = predictions.selectExpr(
        "log1p(duracao_real) AS real",
        "log1p(duracao_prevista) AS previsto",
        "abs(duracao_prevista - duracao_real) AS off",
    )
    pct_within = [
        percent_where(F.col("off") <= 60 * limit).alias(f"pct_ate_{limit}min")
        for limit in TOLERANCES_MINUTES
    ]
    median = exact_quantiles(errors, [], "off", {"median": 0.5}).scalar()
    return compute_error_metrics(errors, extras=pct_within).withColumn(
        "erro_mediano_h", median / 3600
    )


def train_duration_model(
    silver: DataFrame, forest_depth: int = FOREST_DEPTH
) -> DurationModels:
    return DurationModels.fit(
        build_duration_dataset(silver).filter(IS_TRAINING),
        {"floresta": build_random_forest(forest_depth)},
    )


def _predict_seconds(model: DurationModels, silver: DataFrame) -> DataFrame:
    return model.predict(silver).withColumn(
        "duracao_prevista", F.greatest(F.expm1("floresta"), F.lit(0))
    )


def apply_duration_model(silver: DataFrame, store: Store) -> DataFrame:
    """Predict durations in seconds for rows with an opening time. Returns no rows if the saved model is untrained."""
    model = DurationModels.load(store)
    return _predict_seconds(
        model, silver.filter(F.isnotnull("aberto") & bool(model.regressors.stages))
    )


def predict_durations(
    silver: DataFrame, store: Store, forest_depth: int = FOREST_DEPTH
) -> DataFrame:
    """Train and save the random forest, predict all durations in seconds, and report and export the test set."""
    model = train_duration_model(silver, forest_depth)
    scored = _predict_seconds(model, build_duration_dataset(silver)).selectExpr(
        "numero", "duracao AS duracao_real", "conjunto", "duracao_prevista"
    )
    predictions, _ = run_concurrently(
        store.spark,
        [lambda: store.save("previsoes/duracao", scored), lambda: model.save(store)],
    )
    test_df = predictions.filter(IS_TEST)
    run_concurrently(
        store.spark,
        [
            lambda: store.report("duracao", compute_prediction_errors(test_df)),
            lambda: store.export(
                "previsoes/previsao_duracao",
                test_df.orderBy(F.desc("duracao_prevista"), "numero"),
            ),
        ],
    )
    return predictions


def duration_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    forest_depth: int = FOREST_DEPTH,
) -> DataFrame:
    """Predict each incident's resolution time, to help plan what can be completed within a shift.

    Trains a random forest on 80% of the incidents with a valid duration. Returns both training and test rows with
    actual and predicted seconds and their split. Saves the model, the test predictions and their error
    metrics.
    """
    return predict_durations(
        read_silver(spark, data_dir), Store(spark, out_dir), forest_depth
    )


def compare_duration_models(silver: DataFrame, forest_depth: int) -> DataFrame:
    """Compute the ``duration_model_benchmark`` results for the given silver DataFrame."""
    estimators = {
        "linear": LinearRegression(),
        "floresta": build_random_forest(forest_depth),
        "boosting": GBTRegressor(maxIter=100, maxDepth=3, stepSize=0.05, seed=SEED),
    }
    names = ["media", *estimators]
    dataset = build_duration_dataset(silver)
    models = DurationModels.fit(dataset.filter(IS_TRAINING), estimators)
    test_df = models.predict(dataset.filter(IS_TEST)).withColumn(
        "media", F.lit(models.mean)
    )
    metrics = (
        dataset.agg(F.count("*").alias("incidentes"))
        .withColumn("modelo", F.explode(F.lit(names)))
        .join(
            compute_error_metrics(
                test_df.unpivot("real", names, "modelo", "previsto"), ["modelo"]
            ),
            "modelo",
            "left",
        )
        .select(
            "modelo", "incidentes", or_zero("n").alias("n_teste"), "mae", "rmse", "r2"
        )
    )
    return top(metrics, len(names), ["mae", "modelo"])


def duration_model_benchmark(
    spark: SparkSession, data_dir: str, forest_depth: int = FOREST_DEPTH
) -> DataFrame:
    """Benchmark the random forest against linear regression, gradient-boosted trees and a training-mean baseline.

    All models use the same train/test split. Returns one row per model with its log-duration error metrics,
    ranked by mean absolute error.
    """
    return compare_duration_models(read_silver(spark, data_dir), forest_depth)
