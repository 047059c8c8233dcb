"""Small synthetic corpora and naive reference implementations of the operators' shared helpers."""

import hashlib
import re
from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.llm.corpus import SCHEMAS, WORD
from vigia.session import create_small_dataframe
from vigia.sources.tables import to_ddl, table_path

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    *(
        "row",
        "document",
        "count",
        "fingerprint",
        "score",
        "size",
        "shard",
        "piece",
        "tokens",
        "position",
        "lines",
    ),
    *(
        "n_words",
        "n_dropped",
        "words",
        "toxic",
        "group",
        "turns",
        "labels",
        "posicao",
        "_salt",
        "trip",
        "a.b c",
    ),
)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_small_dataframe(spark, list(rows), "doc_id bigint, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_NAMES))


def write_corpus(spark: SparkSession, data_dir: Path, **tables: list[tuple]) -> str:
    """Write all corpus tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for name, fields in SCHEMAS.items():
        create_small_dataframe(spark, tables.get(name, []), to_ddl(fields)).coalesce(
            1
        ).write.parquet(table_path(str(data_dir), name))
    return str(data_dir)


def run_sql(statement: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
            )
        result = conn.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def random_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def words(text: str | None) -> list[str]:
    return re.findall(WORD, (text or "").encode().lower().decode())


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def sorted_rows(rows: Iterable) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
