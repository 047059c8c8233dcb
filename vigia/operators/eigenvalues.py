"""Compute all eigenvalues of a distributed symmetric positive semidefinite matrix.

Uses the one-sided block Jacobi method: columns are split into blocks, and each task orthogonalizes the columns of
two blocks. Blocks are paired round-robin until convergence, when the column norms equal the eigenvalues.
A small matrix is a single pair of blocks and needs only one iteration.
"""

from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.session import checkpoint

CELLS_PER_TASK = 1 << 22

_ROTATED_SCHEMA = "j int, values array<double>, eigenvalue double, overlap double"

# Columns are considered orthogonal when no dot product exceeds this fraction of the largest squared norm.
_TOLERANCE = 1e-10


def _round_robin_pair(block_id: Column, num_blocks: int, iteration: int) -> Column:
    """Return the block's pair ID using the circle method: the last block is fixed and the others rotate."""
    position = F.pmod(block_id - iteration, F.lit(num_blocks - 1))
    return F.when(block_id == num_blocks - 1, 0).otherwise(
        F.least(position, num_blocks - 1 - position)
    )


def eigenvalues(columns: DataFrame, size: int) -> DataFrame:
    """Return one ``eigenvalue`` per column of a ``size`` x ``size`` matrix given as (zero-based ``j``, ``values``)."""

    def orthogonalize_pair(pair: pa.Table) -> pa.Table:
        pair = pair.sort_by("j")
        matrix = np.stack(pair["values"].to_numpy())
        gram_matrix = matrix @ matrix.T
        matrix = np.linalg.eigh(gram_matrix)[1][:, ::-1].T @ matrix
        max_off_diagonal = np.full(len(pair), np.abs(np.triu(gram_matrix, 1)).max())
        norms = np.linalg.norm(matrix, axis=1)
        return pa.table(
            {
                "j": pair["j"],
                "values": list(matrix),
                "eigenvalue": norms,
                "overlap": max_off_diagonal,
            }
        )

    num_blocks = 2 * ceil(size * size / CELLS_PER_TASK)
    converged_rounds = 0
    block_id = F.floor(F.col("j") / ceil(size / num_blocks))
    for iteration in count():
        pairs = columns.select(
            "j",
            "values",
            _round_robin_pair(block_id, num_blocks, iteration).alias("meeting"),
        ).groupBy("meeting")
        columns = checkpoint(pairs.applyInArrow(orthogonalize_pair, _ROTATED_SCHEMA))
        max_off_diagonal, max_norm = columns.agg(
            F.max("overlap"), F.max("eigenvalue")
        ).first()
        converged_rounds = (
            converged_rounds + 1 if max_off_diagonal <= _TOLERANCE * max_norm**2 else 1
        )
        if converged_rounds >= num_blocks - 1:
            return columns.select("eigenvalue")
