"""Classify incidents into the published themes or regimes, keeping labels stable between clustering runs."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigia.functions.incident import holdout
from vigia.models.attributes import ATTRIBUTES, find_frequent_values, with_attributes
from vigia.models.training import IS_TRAINING
from vigia.operators.joins import broadcast_if_small, join_salted
from vigia.session import checkpoint, materialize, ensure_parallelism
from vigia.sources.logs import read_regimes, read_themes
from vigia.sources.store import Store
from vigia.text.cleaning import read_titles
from vigia.warehouse.silver import read_silver

THEME_MODEL = "modelos/atribuicao_tema"
REGIME_MODEL = "modelos/atribuicao_regime"

# Additive smoothing pseudocount for every (token, label) pair.
_SMOOTHING = 0.01


def _with_tokens(df: DataFrame, tokens: Column) -> DataFrame:
    """Add the sorted, distinct ``tokens`` and their hash, ``token_set``, for use as a join key."""
    tokenized = df.withColumn("tokens", F.sort_array(F.array_distinct(tokens)))
    return tokenized.withColumn("token_set", F.xxhash64("tokens"))


@dataclass(frozen=True)
class LabelClassifier:
    """Naive Bayes classifier over token arrays. Trains in a single pass and is robust to label noise.

    ``weights`` is a DataFrame, so it scales to any number of labels and tokens. For each observed ``token`` and
    ``label`` pair it stores the token's ``gain`` and the label's ``prior`` and ``cost`` per known token, in log space.
    """

    column: str
    weights: DataFrame

    @classmethod
    def fit(cls, training: DataFrame, label_col: str, tokens: Column) -> Self:
        # Append a null token to every row to count rows per label.
        token = F.explode(
            F.array_append(F.array_distinct(tokens), F.lit(None).cast("string"))
        ).alias("token")
        pairs = training.select(F.col(label_col).alias("label"), token)
        counts = checkpoint(pairs.groupBy("label", "token").count())
        total_smoothing = (
            _SMOOTHING * counts.agg(F.count_distinct("token") + 1).scalar()
        )
        label_counts = counts.groupBy("label").agg(
            F.max("count").alias("rows"), F.sum("count").alias("uses")
        )
        weights = counts.join(label_counts, "label").select(
            "token",
            "label",
            F.log1p(F.col("count") / _SMOOTHING).alias("gain"),
            F.log("rows").alias("prior"),
            F.log((F.col("uses") - F.col("rows") + total_smoothing) / _SMOOTHING).alias(
                "cost"
            ),
        )
        return cls(label_col, checkpoint(weights))

    @classmethod
    def load(cls, store: Store, name: str) -> Self:
        return cls(
            store.notes(name)["column"],
            store.spark.read.parquet(f"{store.path(name)}/pesos"),
        )

    def save(self, store: Store, name: str, **notes) -> None:
        store.save_model(name, {"pesos": self.weights}, column=self.column, **notes)

    def assign(self, df: DataFrame, tokens: Column) -> DataFrame:
        """Add ``<column>_previsto``: the top-scoring label sharing a token with the row, or else the most frequent.

        Scoring is lazy and runs once per distinct token set.
        """
        tokenized = _with_tokens(df, tokens)
        # Add a null-label row per vocabulary token to count known tokens in the same aggregation.
        vocabulary = self.weights.select("token", F.lit(1.0).alias("gain")).distinct()
        weights = broadcast_if_small(
            self.weights.unionByName(vocabulary, allowMissingColumns=True)
        )
        num_known_tokens = F.sum(F.when(F.isnull("label"), F.col("gain"))).over(
            Window.partitionBy("token_set")
        )
        best_labels = (
            tokenized.select("token_set", "tokens")
            .distinct()
            .select("token_set", F.explode("tokens").alias("token"))
            .join(weights, "token")
            .groupBy("token_set", "label", "prior", "cost")
            .agg(F.sum("gain").alias("gain"))
            .withColumn(
                "loss",
                F.round(
                    num_known_tokens * F.col("cost") - F.col("gain") - F.col("prior"), 9
                ),
            )
            .filter("label IS NOT NULL")
            .groupBy("token_set")
            .agg(F.min_by("label", F.struct("loss", "label")).alias("label"))
        )
        most_frequent_label = self.weights.agg(
            F.min_by("label", F.struct(-F.col("prior"), "label"))
        ).scalar()
        prediction = F.coalesce("label", most_frequent_label).alias(
            f"{self.column}_previsto"
        )
        return join_salted(tokenized, best_labels, "token_set").select(
            *df.columns, prediction
        )


def _title_words() -> Column:
    # Uppercase first so that case folding also equates forms such as 'ß' and 'ss'.
    title = F.lower(F.upper(F.nvl("descricao_resumida", F.lit(""))))
    return F.regexp_extract_all(title, F.lit(r"\p{L}{2,}"), 0)


def _attribute_tokens() -> Column:
    return F.array(*(F.concat_ws("=", F.lit(name), name) for name in ATTRIBUTES))


def _fit_and_predict(
    incidents: DataFrame, labels: DataFrame, label_col: str, tokens: Column
) -> tuple[LabelClassifier, DataFrame]:
    split = F.when(F.isnull(label_col), "sem_rotulo").otherwise(holdout())
    # Tokenize after the shuffle, since token arrays are much larger than their source columns.
    joined = incidents.join(labels, "numero", "left")
    labelled = materialize(
        joined.select(
            "numero", tokens.alias("inputs"), label_col, split.alias("conjunto")
        )
    )
    classifier = LabelClassifier.fit(
        labelled.filter(IS_TRAINING), label_col, F.col("inputs")
    )
    return classifier, classifier.assign(labelled, F.col("inputs")).drop("inputs")


def theme_assignment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify each incident into a published theme by its title, without reclustering.

    Reclustering would renumber the themes and invalidate their names. Returns one row per incident with its
    published theme (if any), predicted theme and dataset split (``conjunto``: training, holdout or unlabelled).
    Saves the model for ``assign_themes``.
    """
    titles = read_titles(spark, data_dir)
    themes = read_themes(spark, data_dir)
    classifier, predictions = _fit_and_predict(titles, themes, "tema", _title_words())
    classifier.save(Store(spark, out_dir), THEME_MODEL)
    return predictions


def assign_themes(incidents: DataFrame, store: Store) -> DataFrame:
    """Add ``tema_previsto`` to incidents that arrived after the saved model was trained."""
    return LabelClassifier.load(store, THEME_MODEL).assign(incidents, _title_words())


def regime_assignment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify each incident into a published regime by its attributes at opening time, without reclustering.

    Returns one row per incident that has an opening time, with its published regime (if any), predicted regime and
    dataset split (``conjunto``: training, holdout or unlabelled). Saves the model for ``assign_regimes``.
    """
    silver = read_silver(spark, data_dir)
    frequent_values = find_frequent_values(silver)
    attributes = ensure_parallelism(
        with_attributes(silver, frequent_values).select("numero", *ATTRIBUTES)
    )
    classifier, predictions = _fit_and_predict(
        attributes, read_regimes(spark, data_dir), "regime", _attribute_tokens()
    )
    classifier.save(Store(spark, out_dir), REGIME_MODEL, kept=frequent_values)
    return predictions


def assign_regimes(silver: DataFrame, store: Store) -> DataFrame:
    """Return the attributes and ``regime_previsto`` for silver rows that arrived after the saved model was trained."""
    attributes = with_attributes(silver, store.notes(REGIME_MODEL)["kept"]).select(
        "numero", *ATTRIBUTES
    )
    return LabelClassifier.load(store, REGIME_MODEL).assign(
        attributes, _attribute_tokens()
    )
