"""Bronze layer: the semicolon-delimited export, typed but otherwise unchanged.

Spark's CSV reader silently repairs malformed quoting, so records are parsed with a regex instead. This
allows each malformed record to be quarantined with a rejection reason.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.functions.expressions import built_once, with_pushdown_barrier
from vigia.functions.strings import matches
from vigia.session import run_concurrently
from vigia.sources.store import Store
from vigia.sources.tables import INCIDENT_FIELDS, read_table
from vigia.warehouse.controls import AUDIT_COLUMNS, check_count, with_audit_columns

# Matches one RFC 4180 field. Possessive quantifiers keep matching time linear on long pasted texts.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^";\r\n]*+)'

# The only accepted formats for non-string values.
_TYPE_PATTERNS = {
    "timestamp_ntz": "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
    "bigint": "-?[0-9]+",
}

_IS_NOT_HEADER = "linha != 1"


@built_once
def _cast_fields() -> dict[str, Column]:
    """Cast non-string fields to their declared types; invalid values become null."""
    return {
        name: F.when(matches(name, _TYPE_PATTERNS[dtype]), F.col(name).try_cast(dtype))
        for name, dtype in INCIDENT_FIELDS.items()
        if dtype in _TYPE_PATTERNS
    }


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


@built_once
def _split_fields() -> Column:
    """Split ``texto`` into fields, or return null if its quoting is malformed. Most records need only a plain split."""
    quoted_fields = F.regexp_extract_all(
        F.concat("texto", F.lit(";")), F.lit(rf"\G({_FIELD_PATTERN});")
    )
    is_plain = matches("texto", r'[^"\r\n]*+')
    has_valid_quoting = matches("texto", f"{_FIELD_PATTERN}(?:;{_FIELD_PATTERN})*+")
    return F.when(is_plain, F.split("texto", ";")).when(
        has_valid_quoting, F.transform(quoted_fields, _unquote)
    )


@built_once
def _fields_by_name() -> list[Column]:
    fields, empty = F.col("campos"), F.lit("")
    return [
        F.nullif(fields[position], empty).alias(name)
        for position, name in enumerate(INCIDENT_FIELDS)
    ]


def _split_records(records: DataFrame) -> DataFrame:
    """Drop header rows and add the parsed fields (``campos``) and any rejection reason (``motivo``)."""
    reason = (
        F.when(F.isnull("texto"), "registro nulo")
        .when(F.isnull("campos"), "aspas incorretas")
        .when(F.size("campos") != len(INCIDENT_FIELDS), "número de campos incorreto")
    )
    return (
        records.filter(_IS_NOT_HEADER)
        .withColumn("campos", with_pushdown_barrier(_split_fields()))
        .withColumn("motivo", reason)
    )


def parse_records(records: DataFrame, origin: Sequence[str] = ("seq",)) -> DataFrame:
    """Parse valid records into typed fields, keeping the lineage columns listed in ``origin``."""
    valid_records = _split_records(records).filter("motivo IS NULL")
    return valid_records.select(*origin, *_fields_by_name()).withColumns(_cast_fields())


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the malformed records with their file, line and rejection reason."""
    return _split_records(records).filter("motivo IS NOT NULL").drop("campos")


def load_bronze(
    records: DataFrame, store: Store, origin: Sequence[str] = ("seq",)
) -> dict[str, int]:
    """Overwrite ``bronze`` and ``rejeitados``, check that no record is lost, and return both row counts."""
    loaded_count, rejected_count, source_count = run_concurrently(
        store.spark,
        [
            lambda: store.save(
                "bronze", with_audit_columns(parse_records(records, origin))
            ).count(),
            lambda: store.save("rejeitados", rejected_records(records)).count(),
            records.filter(_IS_NOT_HEADER).count,
        ],
    )
    check_count("bronze", loaded_count, source_count - rejected_count)
    return {"bronze": loaded_count, "rejeitados": rejected_count}


def bronze_csv_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the CSV export into a typed table, quarantining malformed records.

    Returns the ``bronze`` table: one row per valid record, including duplicate tickets, with text unchanged.
    Empty fields, invalid dates and unparseable numbers become null and do not cause the record to be rejected.
    Records that are null, incorrectly quoted or have the wrong number of fields go to ``rejeitados``.
    """
    store = Store(spark, out_dir)
    load_bronze(read_table(spark, data_dir, "incident_csv"), store)
    return store.read("bronze").drop(*AUDIT_COLUMNS)
