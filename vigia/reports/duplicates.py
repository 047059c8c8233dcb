"""Reports on duplicate tickets opened as children of another incident."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.domain import REFERENCE_DAY
from vigia.functions.calendar import Period
from vigia.functions.incident import NAME_PLACEHOLDERS, is_not_placeholder
from vigia.operators.ancestry import find_roots
from vigia.operators.joins import broadcast_if_small, join_skewed, join_salted
from vigia.operators.ranking import top
from vigia.session import checkpoint
from vigia.sources.tables import read_incidents

TOP_N_STORMS = 10


def _select_parent_links(incidents_df: DataFrame) -> DataFrame:
    """Select ``numero`` and its parent ``pai``, which is null for a missing parent or a self-reference."""
    return incidents_df.select(
        "numero", F.nullif(F.trim("incidente_pai"), "numero").alias("pai")
    )


def find_largest_storms(incidents_df: DataFrame, period: Period) -> DataFrame:
    """Find the parents with the most children in ``period``, using broadcast joins to avoid shuffling incidents."""
    child_counts_df = (
        _select_parent_links(incidents_df.filter(period.holds("aberto")))
        .filter(is_not_placeholder("pai", NAME_PLACEHOLDERS))
        .groupBy("pai")
        .agg(F.count("*").alias("filhos"))
    )
    storms_df = checkpoint(
        top(child_counts_df, TOP_N_STORMS, [F.desc("filhos"), "pai"]).select(
            "pai", "posicao", "filhos"
        )
    )
    details_df = incidents_df.selectExpr(
        "numero AS pai",
        "true AS conhecido",
        "aberto AS aberto_pai",
        "grupo_designado AS grupo_pai",
    )
    matched_df = details_df.join(F.broadcast(storms_df), "pai", "left_semi")
    return storms_df.join(F.broadcast(matched_df), "pai", "left").fillna(
        {"conhecido": False}
    )


def parent_storms(
    spark: SparkSession, data_dir: str, day: date = REFERENCE_DAY, days: int = 30
) -> DataFrame:
    """Find the top ten parent incidents by number of recent duplicate tickets.

    ``filhos`` counts the direct children opened in the ``days`` up to ``day``. Parents missing from the export
    are still ranked, with ``conhecido`` set to false; the others include their opening time and team.
    """
    return find_largest_storms(
        read_incidents(spark, data_dir), Period.ending(day, days)
    )


def _find_referenced_parents(tickets_df: DataFrame) -> DataFrame:
    """Return the tickets referenced as a parent, with their direct child count (``filhos``)."""
    child_counts_df = (
        tickets_df.filter("pai IS NOT NULL")
        .groupBy(F.col("pai").alias("numero"))
        .agg(F.count("*").alias("filhos"))
    )
    return checkpoint(tickets_df.join(broadcast_if_small(child_counts_df), "numero"))


def _with_roots(parents_df: DataFrame) -> DataFrame:
    """Add each parent's root (``raiz``) and depth (``profundidade``). Every existing ancestor is in ``parents_df``."""
    edges_df = join_salted(
        parents_df, parents_df.selectExpr("numero AS pai", "true AS found"), "pai"
    ).filter("found")
    roots_df = find_roots(edges_df).withColumn("linked", F.lit(True))
    is_root = F.isnull("linked")
    root_cols = {
        "raiz": F.when(is_root, F.col("numero")).otherwise(F.col("raiz")),
        "profundidade": F.when(is_root, 0).otherwise(F.col("profundidade")),
    }
    return checkpoint(
        parents_df.drop("pai").join(roots_df, "numero", "left").withColumns(root_cols)
    )


def resolve_incident_roots(incidents_df: DataFrame) -> DataFrame:
    """Resolve each incident's root by traversing only the much smaller set of parents, then joining the children."""
    tickets_df = _select_parent_links(incidents_df)
    parents_df = _with_roots(_find_referenced_parents(tickets_df))
    tree_sizes_df = parents_df.groupBy("raiz").agg(
        (F.sum("filhos") + 1).alias("familia")
    )
    parent_lookup_df = join_salted(parents_df, tree_sizes_df, "raiz").selectExpr(
        "numero AS pai",
        "raiz",
        "int(profundidade + 1) AS profundidade",
        "raiz IS NULL AS em_ciclo",
        "familia",
    )
    root_defaults = {
        "raiz": F.col("numero"),
        "profundidade": F.lit(0),
        "em_ciclo": F.lit(False),
        "familia": F.coalesce("own_family", F.lit(1)),
    }
    is_root = F.isnull("em_ciclo")
    output_cols = [
        F.when(is_root, value).otherwise(F.col(name)).alias(name)
        for name, value in root_defaults.items()
    ]
    size_lookup_df = broadcast_if_small(tree_sizes_df.toDF("numero", "own_family"))
    return (
        join_skewed(tickets_df, parent_lookup_df, "pai")
        .join(size_lookup_df, "numero", "left")
        .select("numero", *output_cols)
    )


def incident_root_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow parent links to the root incident, so that related duplicates can be closed together.

    One row per incident with its root (``raiz``), depth and tree size. A missing or unknown parent ends the
    traversal. Incidents whose links lead to a cycle are flagged with ``em_ciclo`` and have no root.
    """
    return resolve_incident_roots(read_incidents(spark, data_dir))
