"""Build silver with Spark catalog tables as source and target, for sites whose incidents are already in a warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.sources.store import Store
from vigia.sources.tables import INCIDENT_FIELDS
from vigia.warehouse.controls import check_count
from vigia.warehouse.publishing import (
    DISPLAY_NAMES,
    as_verdict,
    quoted_col,
    normalise_column_name,
)
from vigia.warehouse.silver import SILVER_COLUMNS, to_silver


def conform_incidents(source: DataFrame) -> DataFrame:
    """Conform ``source`` to the incident schema, matching columns by normalised display name or field name.

    The verdict (string, numeric or boolean) is mapped to 'SIM' or 'NAO'. The original is kept as ``veredito_origem``.
    """
    source_cols = {
        normalise_column_name(name): quoted_col(name)
        for name in reversed(source.columns)
    }
    fields = {}
    for name, display_name in zip(INCIDENT_FIELDS, DISPLAY_NAMES):
        fields[name] = source_cols.get(
            normalise_column_name(display_name),
            source_cols.get(normalise_column_name(name)),
        )
        if fields[name] is None:
            raise ValueError(f"The table has no column {display_name!r}.")
    typed_cols = [
        fields[name].try_cast(dtype).alias(name)
        for name, dtype in INCIDENT_FIELDS.items()
    ]
    verdict_cols = {
        "veredito_origem": F.col("kpi_violado"),
        "kpi_violado": as_verdict(F.col("kpi_violado")),
    }
    return source.select(typed_cols).withColumns(verdict_cols)


def load_catalog_table(
    spark: SparkSession, source: str, target: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the incidents in the catalog table ``source``, load them into the silver table ``target`` and return it.

    The data is written and its row count validated before ``target`` is created or replaced as an external table.
    """
    store = Store(spark, out_dir)
    incidents = conform_incidents(spark.table(source))
    silver = to_silver(incidents, "veredito_origem").select(
        *SILVER_COLUMNS, "veredito_origem"
    )
    check_count(
        target, store.save(f"catalogo/{target}", silver).count(), incidents.count()
    )
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:target)", {"target": target})
    spark.catalog.createTable(
        target, store.path(f"catalogo/{target}"), "parquet", silver.schema
    )
    return spark.table(target)
