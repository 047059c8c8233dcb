"""Target encoding for categorical attributes.

There can be millions of assets, so one-hot encoding is too wide for tree models, and MLlib's encoders store
all values inside the model. This module keeps them in a lookup table instead. Each value is replaced by its mean
target minus the global mean, shrunk towards 0 for rare values; null and unseen values are encoded as 0.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.functions.expressions import or_zero, sum_where
from vigia.functions.incident import random_bucket
from vigia.operators.grids import unpivot_dimensions
from vigia.operators.joins import fits_broadcast, join_salted, find_hot_keys
from vigia.session import checkpoint

FOLDS = 5

# Smoothing strength: the encoding of a value seen this many times is shrunk by half.
SHRINKAGE = 20


def fold() -> Column:
    """Return each incident's fold index."""
    return random_bucket("fold", FOLDS)


def _out_of_fold_encoding(left_out: int) -> Column:
    """Aggregate the encoding without fold ``left_out``. Rounding removes summation-order noise for reproducibility."""
    is_included = F.col("fold") != left_out
    return F.round(
        sum_where(is_included, "excess") / (F.count_if(is_included) + SHRINKAGE), 6
    )


@dataclass(frozen=True)
class TargetEncodings:
    """Per attribute and value, ``table`` holds one out-of-fold encoding per fold, then the full-data encoding."""

    attributes: Sequence[str]
    table: DataFrame

    @classmethod
    def fit(
        cls, train_df: DataFrame, attributes: Sequence[str], target_col: str
    ) -> Self:
        residual = F.col(target_col) - train_df.agg(F.avg(target_col)).scalar()
        unpivoted = unpivot_dimensions(
            train_df.withColumns({"fold": fold(), "excess": residual}),
            attributes,
            "fold",
            "excess",
        )
        encodings = F.array(*map(_out_of_fold_encoding, range(FOLDS + 1)))
        return cls(
            attributes,
            checkpoint(
                unpivoted.groupBy("dimensao", "valor").agg(encodings.alias("codes"))
            ),
        )

    @cached_property
    def _is_small(self) -> dict[str, bool]:
        return dict(
            self.table.groupBy("dimensao").agg(fits_broadcast(self.table)).collect()
        )

    def encode(
        self,
        df: DataFrame,
        numeric_features: Sequence[Column],
        for_training: bool = False,
    ) -> DataFrame:
        """Add the array column ``inputs``: the target encodings followed by ``numeric_features``.

        Training rows use out-of-fold encodings to prevent target leakage. Attributes with too many values to
        broadcast use a salted join.
        """
        encoded = df
        for name in self.attributes:
            lookup_df = (
                self.table.filter(F.col("dimensao") == name)
                .select("valor", "codes")
                .toDF(name, f"{name}_codes")
            )
            if self._is_small.get(name, True):
                encoded = encoded.join(F.broadcast(lookup_df), name, "left")
            else:
                encoded = join_salted(encoded, lookup_df, name, find_hot_keys(df, name))
        encoding_index = fold() if for_training else FOLDS
        encodings = [
            or_zero(F.col(f"{name}_codes")[encoding_index]) for name in self.attributes
        ]
        return encoded.select(
            *df.columns, F.array(*encodings, *numeric_features).alias("inputs")
        )


def with_feature_vector(encoded: DataFrame) -> DataFrame:
    """Add the MLlib vector column ``features``, built from the ``inputs`` array."""
    return encoded.withColumn("features", array_to_vector("inputs"))
