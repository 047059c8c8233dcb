"""Test helpers for writing input tables, running reference SQL against them and comparing results."""

import io
import math
import os
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from vigia.sources.tables import SCHEMAS, table_path

LOADED_AT = datetime(2026, 1, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp)


def ticket_id(number: int) -> str:
    return f"INC{number:010d}"


def write_table(path: Path | str, table_name: str, rows: Iterable[dict]) -> None:
    """Write rows to Parquet with the schema of ``table_name``. Omitted columns get a default if required, else null."""
    schema = pa.schema(
        [
            (col_name, _ARROW_TYPES[dtype])
            for col_name, dtype in SCHEMAS[table_name].items()
        ]
    )
    default_timestamps = dict.fromkeys(
        ["dt_carga", "atualizado_em", "extraido_em"], LOADED_AT
    )
    rows_with_defaults = [
        {
            "seq": index,
            "numero": ticket_id(index),
            "arquivo": "export.csv",
            "linha": index + 1,
            **default_timestamps,
            **row,
        }
        for index, row in enumerate(rows, start=1)
    ]
    pq.write_table(pa.Table.from_pylist(rows_with_defaults, schema), path)


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        write_table(table_path(str(data_dir), name), name, tables.get(name, []))
    return str(data_dir)


def run_sql(query: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def parquet_row_counts(root_dir: str) -> dict[Path, int]:
    """Return the row count of each Parquet file under ``root_dir``."""
    return {
        file: pq.read_metadata(file).num_rows
        for file in Path(root_dir).rglob("*.parquet")
    }


def rows_written_since(previous_counts: dict[Path, int], root_dir: str) -> int:
    return sum(
        row_count
        for file, row_count in parquet_row_counts(root_dir).items()
        if file not in previous_counts
    )


def collect_rows(df: DataFrame) -> list[dict]:
    return [row.asDict() for row in df.collect()]


def column(df: DataFrame, name: str, order_by: str | Sequence[str] = "numero") -> list:
    return [row[name] for row in df.orderBy(order_by).collect()]


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that columns, types and values match, ignoring row order and comparing floats with a tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    float_columns = {
        name
        for row in actual + expected
        for name, value in row.items()
        if isinstance(value, float)
    }

    def sort_key(row: dict) -> list[str]:
        return [
            repr(row[name])
            for name in sorted(row, key=lambda name: name in float_columns)
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {actual_row}"
