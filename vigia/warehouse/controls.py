"""Audit columns and row-count checks shared by all loads."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AUDIT_COLUMNS = ("dt_carga", "usuario_carga")


class LoadError(RuntimeError):
    """Raised when stored data fails post-load validation."""


def with_audit_columns(df: DataFrame) -> DataFrame:
    """Add the UTC load timestamp and current user. The timestamp is a literal, so all outputs of ``df`` share it."""
    now = F.lit(f"{datetime.now(UTC):%Y-%m-%d %H:%M:%S.%f}").cast("timestamp_ntz")
    return df.withColumns({"dt_carga": now, "usuario_carga": F.current_user()})


def check_count(table_name: str, actual: int, expected: int) -> None:
    """Raise ``LoadError`` if the table's actual row count differs from the expected count."""
    if actual != expected:
        raise LoadError(f"{table_name} holds {actual} rows instead of {expected}.")
