"""Embed titles as low-dimensional dense vectors using a truncated SVD of their TF-IDF matrix.

Subspace iteration (Halko, Martinsson and Tropp, 2011) multiplies a small basis by the matrix and its transpose until
convergence. Each iteration is one pass over the distinct texts. The basis has one row per term, so the vocabulary
size limit caps the data broadcast and collected at about 30 MB.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.domain import SEED
from vigia.models.training import for_many_passes
from vigia.operators.joins import join_skewed
from vigia.session import materialize
from vigia.text.cleaning import read_titles
from vigia.text.tfidf import (
    NGRAM_CONFIGS,
    deduplicate_texts,
    documents,
    learn_vocabulary,
    vectorise,
)

DIMENSIONS = 100

# Oversampling speeds up convergence, which is reached when an iteration's relative gain is within the tolerance.
_OVERSAMPLING_COMPONENTS = 28
_CONVERGENCE_TOLERANCE = 2e-4

_TEXTS_PER_BATCH = 2048
_TERMS_PER_BLOCK = 256


def _make_projector(
    basis: np.ndarray, spark: SparkSession
) -> Callable[[pa.RecordBatch], tuple[np.ndarray, ...]]:
    """Broadcast ``basis`` and return a function that projects a batch of texts onto it.

    The function returns the coordinates, plus the row index, term index and value of each sparse input entry.
    """
    basis_bc = spark.sparkContext.broadcast(basis)

    def project(texts: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        lengths = texts["indices"].value_lengths().to_numpy()
        term_idx = texts["indices"].flatten().to_numpy()
        values = texts["valores"].flatten().to_numpy()
        coords = np.zeros((len(texts), basis_bc.value.shape[1]))
        offsets = np.cumsum(lengths) - lengths
        coords[lengths > 0] = np.add.reduceat(
            values[:, None] * basis_bc.value[term_idx], offsets[lengths > 0]
        )
        return coords, np.arange(len(texts)).repeat(lengths), term_idx, values

    return project


def _multiply_by_gram_matrix(vectors: DataFrame, basis: np.ndarray) -> np.ndarray:
    """Multiply ``basis`` by the weighted Gram matrix of ``vectors``.

    Each task's partial product is split into blocks of terms, which are summed in a fixed order for reproducibility.
    """
    project = _make_projector(basis, vectors.sparkSession)
    shape = basis.shape

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros(shape)
        for batch in batches:
            for start in range(0, len(batch), _TEXTS_PER_BATCH):
                texts = batch[start : start + _TEXTS_PER_BATCH]
                coords, row_idx, term_idx, values = project(texts)
                np.add.at(
                    product,
                    term_idx,
                    (values * texts["peso"].to_numpy()[row_idx])[:, None]
                    * coords[row_idx],
                )
        blocks = [
            product[start : start + _TERMS_PER_BLOCK].ravel()
            for start in range(0, shape[0], _TERMS_PER_BLOCK)
        ]
        yield pa.record_batch({"block": range(len(blocks)), "cells": blocks})

    def sum_partials(partials: pa.Table) -> pa.Table:
        sorted_cells = np.sort(np.stack(partials["cells"].to_numpy()), axis=0)
        return pa.table(
            {"block": partials["block"][:1], "cells": [sorted_cells.sum(axis=0)]}
        )

    schema = "block bigint, cells array<double>"
    blocks = (
        vectors.mapInArrow(multiply_partition, schema)
        .groupBy("block")
        .applyInArrow(sum_partials, schema)
        .toArrow()
    )
    return np.concatenate(blocks.sort_by("block")["cells"].to_numpy()).reshape(shape)


def compute_top_components(
    vectors: DataFrame, vocab_size: int, dimensions: int
) -> np.ndarray:
    """Return the top right singular vectors of the weighted sparse ``vectors``.

    The result has one orthonormal component per column, ordered by decreasing singular value.
    """
    if not vocab_size:
        return np.zeros((0, 0))
    product = np.random.default_rng(SEED).normal(
        size=(vocab_size, min(vocab_size, dimensions + _OVERSAMPLING_COMPONENTS))
    )
    energy = 0.0
    while True:
        basis = np.linalg.qr(product)[0]
        product = _multiply_by_gram_matrix(vectors, basis)
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
        previous_energy = energy
        energy = eigenvalues[-dimensions:].sum()
        if energy - previous_energy <= _CONVERGENCE_TOLERANCE * energy:
            return basis @ eigenvectors[:, ::-1][:, :dimensions]


def title_latent_vectors(
    spark: SparkSession, data_dir: str, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Embed each title as a dense vector (100 dimensions by default), so that similar problems lie close together.

    Returns one row per incident with a non-empty cleaned title: its number of in-vocabulary terms, its embedding
    (``vetor``) with the leading component first, and the fraction of its squared TF-IDF norm retained (``retido``).
    """
    ngram_config = NGRAM_CONFIGS["word_1_2"]
    cleaned = materialize(documents(read_titles(spark, data_dir)))
    texts = deduplicate_texts(cleaned.withColumn("peso", F.lit(1)))
    vocabulary = learn_vocabulary(texts, ngram_config)
    vectors = for_many_passes(
        vectorise(texts, ngram_config, vocabulary, ["texto"]), ["numero"]
    )
    project = _make_projector(
        compute_top_components(
            vectors.drop("texto", "numero"), vocabulary.count(), dimensions
        ),
        spark,
    )

    def embed_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coords = project(batch)[0]
            embeddings = pa.array(list(coords), pa.list_(pa.float64()))
            columns = [
                batch["texto"],
                batch["indices"].value_lengths(),
                embeddings,
                np.square(coords).sum(axis=1),
            ]
            yield pa.record_batch(columns, names=["texto", "termos", "vetor", "retido"])

    latent = vectors.mapInArrow(
        embed_partition, "texto string, termos int, vetor array<double>, retido double"
    )
    return join_skewed(cleaned.select("numero", "texto"), latent, "texto").drop("texto")
