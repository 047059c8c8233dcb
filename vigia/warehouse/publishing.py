"""Publish silver and the latest predictions to the serving tables used by dashboards."""

import re
from collections.abc import Iterable, Sequence
from functools import partial, reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.functions.expressions import or_zero
from vigia.functions.strings import ascii_form, equals_ignore_case
from vigia.session import run_concurrently
from vigia.sources.logs import PREDICTION_LOGS, get_latest_values
from vigia.sources.store import Store
from vigia.sources.tables import read_table
from vigia.warehouse.controls import LoadError
from vigia.warehouse.silver import SILVER_COLUMNS, SILVER_FLAGS, read_silver

VERDICT_COLUMN = "KPI Violado?"

# User-facing names of the silver columns, in schema order.
DISPLAY_NAMES = [
    "Número",
    "Prioridade",
    "Produto",
    "Categoria",
    "Subcategoria",
    "Grupo designado",
    "Item de configuração",
    "Aberto",
    "Resolvido",
    "Encerrado",
    "Duração",
    "Código de fechamento",
    "Descrição resumida",
    "Solução",
    "Aberto por",
    "Incidente Pai",
    "Status",
    "Entrou para KPI?",
    VERDICT_COLUMN,
    *SILVER_FLAGS,
]

# Columns required by dashboards, mapped to their data types.
REQUIRED_DISPLAY_COLUMNS = {
    "Prioridade": "string",
    "Produto": "string",
    "Categoria": "string",
    "Grupo designado": "string",
    "Aberto": "timestamp_ntz",
    "Status": "string",
    VERDICT_COLUMN: "string",
}


def _words(name: str) -> list[str]:
    return re.findall("[a-z0-9]+", ascii_form(name).lower())


def normalise_column_name(name: str) -> str:
    """Lowercase a column name and strip accents, punctuation and whitespace."""
    return "".join(_words(name))


def quoted_col(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def as_verdict(value: Column) -> Column:
    """Map a string, numeric or boolean verdict to 'SIM' or 'NAO', preserving nulls."""
    is_violation = equals_ignore_case(
        F.trim(value.cast("string")), ["1", "1.0", "TRUE", "SIM"]
    )
    return F.when(is_violation, "SIM").when(value.isNotNull(), "NAO")


def sanitise_column_names(names: Iterable[str]) -> list[str]:
    """Convert column names to warehouse-safe identifiers, suffixing duplicates with ``_2``, ``_3`` and so on."""
    sanitised: list[str] = []
    for name in names:
        base_name = "_".join(_words(name.replace("%", " pct "))) or "coluna"
        base_name = f"c_{base_name}" if base_name[0].isdigit() else base_name
        candidates = (
            base_name if suffix == 1 else f"{base_name}_{suffix}" for suffix in count(1)
        )
        sanitised.append(
            next(candidate for candidate in candidates if candidate not in sanitised)
        )
    return sanitised


def with_display_names(published: DataFrame) -> DataFrame:
    """Restore display names, ignoring case, accents and punctuation, and add missing required columns.

    The verdict and its flag normalise to the same name and are distinguished by data type. If the verdict column
    is missing, it is derived from the flag, which may itself be a string. Unknown columns keep their names.
    """
    display_name_lookup = {normalise_column_name(name): name for name in DISPLAY_NAMES}
    restored: dict[str, Column] = {}
    for name, dtype in published.dtypes:
        if normalise_column_name(name) in ("kpiviolado", "kpiviolado2"):
            display_name = VERDICT_COLUMN if dtype == "string" else "kpi_violado"
        else:
            display_name = display_name_lookup.get(normalise_column_name(name), name)
        restored[name if display_name in restored else display_name] = quoted_col(name)
    if "kpi_violado" in restored:
        restored.setdefault(
            VERDICT_COLUMN,
            F.when(restored["kpi_violado"].cast("double") == 1, "SIM").otherwise("NAO"),
        )
    elif VERDICT_COLUMN in restored:
        is_boolean_string = equals_ignore_case(
            F.trim(restored[VERDICT_COLUMN]), ["0", "0.0", "1", "1.0", "FALSE", "TRUE"]
        )
        restored[VERDICT_COLUMN] = F.when(
            is_boolean_string, as_verdict(restored[VERDICT_COLUMN])
        ).otherwise(restored[VERDICT_COLUMN])
    for name, dtype in REQUIRED_DISPLAY_COLUMNS.items():
        restored.setdefault(name, F.lit(None).cast(dtype))
    return published.select(*(column.alias(name) for name, column in restored.items()))


def publish_silver(silver: DataFrame, store: Store) -> DataFrame:
    """Overwrite and return the serving table ``incidentes``."""
    return store.save(
        "incidentes",
        silver.select(SILVER_COLUMNS).toDF(*sanitise_column_names(DISPLAY_NAMES)),
    )


def read_published_incidents(store: Store) -> DataFrame:
    """Read the serving table with its display names restored."""
    return with_display_names(store.read("incidentes"))


def publish_silver_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish silver with sanitised column names and report per-column completeness.

    Returns one row per column of the serving table ``incidentes``: its display name (``origem``), its published
    name (``coluna``), and the row and non-null counts as stored. ``read_published_incidents`` restores the
    display names.
    """
    published = publish_silver(read_silver(spark, data_dir), Store(spark, out_dir))
    counts = published.agg(
        F.count("*").alias("linhas"),
        F.array(*map(F.count, published.columns)).alias("filled"),
    )
    index = F.col("index")
    return counts.select(
        "linhas", F.posexplode("filled").alias("index", "preenchidos")
    ).select(
        (index + 1).alias("posicao"),
        F.lit(DISPLAY_NAMES)[index].alias("origem"),
        F.lit(published.columns)[index].alias("coluna"),
        "linhas",
        "preenchidos",
    )


def count_rows_and_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return a single row with the row count (``linhas``) and duplicate key count (``chaves_repetidas``)."""
    totals = [
        or_zero(F.sum("count")).alias("linhas"),
        F.count_if(F.col("count") > 1).alias("chaves_repetidas"),
    ]
    return df.groupBy(*key_cols).count().agg(*totals)


def publish_log(log: DataFrame, name: str, store: Store) -> DataFrame:
    """Publish the latest row per ticket from one of ``PREDICTION_LOGS`` as a table and as CSV."""
    value_col = PREDICTION_LOGS[name]
    versions = log.select("seq", "numero", value_col).distinct()
    latest = get_latest_values(
        versions, value_col, F.max("seq").alias("seq"), F.count("*").alias("versoes")
    )
    published = store.save(name, latest)
    if (
        duplicate_count := count_rows_and_duplicate_keys(published, ["numero"])
        .first()
        .chaves_repetidas
    ):
        raise LoadError(f"{name} holds {duplicate_count} tickets more than once.")
    store.export(f"{name}_csv", published)
    return published.withColumn("tabela", F.lit(name))


def publish_prediction_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the append-only prediction logs to the latest row per ticket and publish them as tables and CSV.

    Otherwise dashboards would count a ticket once per load. Returns the union of all four tables, labelled by
    ``tabela``. The latest value is kept even if it is null, and ``versoes`` counts the versions written.
    """
    store = Store(spark, out_dir)
    jobs = [
        partial(publish_log, read_table(spark, data_dir, name), name, store)
        for name in PREDICTION_LOGS
    ]
    published = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        run_concurrently(spark, jobs),
    )
    return published.select(
        "tabela", "numero", "seq", *PREDICTION_LOGS.values(), "versoes"
    )
