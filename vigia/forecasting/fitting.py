"""Fit and apply small models in parallel, one per series, horizon, fold and candidate.

Each group is a single daily series, so its size is bounded by the date range rather than the incident count.
Models are represented as DataFrame rows and can be saved and loaded like any other table.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import fields

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from vigia.domain import HORIZONS
from vigia.forecasting import learners
from vigia.forecasting.learners import Candidate, Model
from vigia.functions.expressions import explode_records

# Pickle the learners module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(learners)

_MAX_TASKS = 1000

_MODEL_SCHEMA = (
    "intercept double, weights array<double>, depth int, split_features array<int>,"
    " split_values array<double>, leaves array<double>, importances array<double>"
)


def explode_horizons(series: DataFrame, **prefixes: str) -> DataFrame:
    """Explode to one row per day and ``horizonte``. ``real="alvo"`` fills ``real`` from ``alvo_d1`` or ``alvo_d7``."""
    horizon_records = [
        {"horizonte": F.lit(horizon), "days_ahead": F.lit(days_ahead)}
        | {name: F.col(f"{prefix}_d{days_ahead}") for name, prefix in prefixes.items()}
        for horizon, days_ahead in HORIZONS.items()
    ]
    return series.select("*", explode_records(horizon_records))


def explode_candidates(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Replicate each row once per candidate, with the candidate name in ``candidato``."""
    return df.withColumn("candidato", F.explode(F.lit(list(names))))


def rounded_forecast() -> Column:
    """Round ``previsto`` to an integer incident count."""
    return F.round("previsto").cast("bigint").alias("previsto")


def _partition_by_model(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Repartition and group by the model keys, using an explicit partition count.

    The input is so small that adaptive query execution would otherwise coalesce all fits into one task, and
    fits vary widely in cost.
    """
    num_partitions = min(
        3 * df.sparkSession.sparkContext.defaultParallelism, _MAX_TASKS
    )
    return df.repartition(num_partitions, *keys).groupBy(*keys)


def fit_models(
    train_df: DataFrame, by: Sequence[str], candidates: Mapping[str, Candidate]
) -> DataFrame:
    """Fit one model per group and ``candidato``, using ``real`` as the target."""
    keys = [*by, "candidato"]

    def fit(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([dict(zip(keys, key)) | vars(candidates[key[-1]].fit(pdf))])

    return _partition_by_model(train_df, keys).applyInPandas(
        fit, f"{train_df.select(keys).schema.toDDL()}, {_MODEL_SCHEMA}"
    )


def apply_models(
    models: DataFrame,
    df: DataFrame,
    by: Sequence[str],
    candidates: Mapping[str, Candidate],
) -> DataFrame:
    """Add predictions as ``previsto``, dropping rows with no model for their group and ``candidato``."""
    keys = [*by, "candidato"]

    def predict(key: tuple, pdf: pd.DataFrame, model_pdf: pd.DataFrame) -> pd.DataFrame:
        if model_pdf.empty or pdf.empty:
            return pdf.head(0).assign(previsto=0.0)
        model = Model(
            **{field.name: model_pdf.at[0, field.name] for field in fields(Model)}
        )
        return pdf.assign(previsto=model.predict(candidates[key[-1]].inputs(pdf)))

    # Re-alias the model columns to avoid ambiguous references, since both sides usually share the same lineage.
    grouped_models = models.toDF(*models.columns).groupBy(keys)
    return (
        df.groupBy(keys)
        .cogroup(grouped_models)
        .applyInPandas(predict, f"{df.schema.toDDL()}, previsto double")
    )


def backtest(
    df: DataFrame,
    by: Sequence[str],
    candidates: Mapping[str, Candidate],
    is_training: Column,
) -> DataFrame:
    """Train on rows matching ``is_training`` and return the rest with ``previsto``. Models are not persisted."""

    def fit_and_predict(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        candidate = candidates[key[-1]]
        is_train = pdf.pop("_trains")
        if is_train.all() or not is_train.any():
            return pdf.head(0).assign(previsto=0.0)
        return pdf[~is_train].assign(
            previsto=candidate.fit(pdf[is_train]).predict(
                candidate.inputs(pdf[~is_train])
            )
        )

    groups = _partition_by_model(
        df.withColumn("_trains", is_training), [*by, "candidato"]
    )
    return groups.applyInPandas(
        fit_and_predict, f"{df.schema.toDDL()}, previsto double"
    )
