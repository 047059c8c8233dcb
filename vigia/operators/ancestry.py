"""Resolve the root of each node in a child-to-parent hierarchy."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.functions.expressions import or_zero
from vigia.operators.joins import join_salted
from vigia.session import checkpoint


def _jump_pointers(unresolved: DataFrame, nodes: DataFrame) -> DataFrame:
    """Point each unresolved node at its ancestor's current ancestor. An ancestor with no parent is a root."""
    ancestors = nodes.toDF("raiz", "above", "further", "known")
    return join_salted(unresolved, ancestors, "raiz").select(
        "numero",
        F.coalesce("above", "raiz").alias("raiz"),
        (F.col("profundidade") + or_zero("further")).alias("profundidade"),
        F.coalesce("known", F.lit(True)).alias("settled"),
    )


def find_roots(edges: DataFrame) -> DataFrame:
    """Return the root (``raiz``) and depth (``profundidade``) of each ``numero`` in ``edges`` (numero, pai).

    Pointer jumping doubles the distance covered in each iteration, so a chain of n edges needs about log2(n)
    iterations. Once an iteration resolves nothing, the remaining nodes lead into cycles and get a null root and depth.
    """
    unresolved = checkpoint(
        edges.selectExpr(
            "numero", "pai AS raiz", "1L AS profundidade", "false AS settled"
        )
    )
    resolved_dfs: list[DataFrame] = []
    should_continue = True
    while should_continue:
        updated = checkpoint(
            _jump_pointers(
                unresolved, reduce(DataFrame.union, resolved_dfs, unresolved)
            )
        )
        resolved_dfs.append(updated.filter("settled"))
        unresolved = updated.filter("NOT settled")
        should_continue = updated.selectExpr(
            "any(settled) AND any(NOT settled)"
        ).first()[0]
    resolved = reduce(DataFrame.union, resolved_dfs).drop("settled")
    return resolved.unionByName(unresolved.select("numero"), allowMissingColumns=True)
