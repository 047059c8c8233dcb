"""The input tables and their declared schemas."""

from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Incident fields, in the order the ticket system exports them.
INCIDENT_FIELDS = {
    "numero": "string",
    "prioridade": "string",
    "produto": "string",
    "categoria": "string",
    "subcategoria": "string",
    "grupo_designado": "string",
    "item_configuracao": "string",
    "aberto": "timestamp_ntz",
    "resolvido": "timestamp_ntz",
    "encerrado": "timestamp_ntz",
    "duracao": "bigint",
    "codigo_fechamento": "string",
    "descricao_resumida": "string",
    "solucao": "string",
    "aberto_por": "string",
    "incidente_pai": "string",
    "status": "string",
    "entrou_kpi": "string",
    "kpi_violado": "string",
}


def _log_schema(**fields: str) -> dict[str, str]:
    return {"seq": "bigint", **fields, "dt_carga": "timestamp_ntz"}


SCHEMAS = {
    "incidents": {**INCIDENT_FIELDS, "dt_carga": "timestamp_ntz"},
    "incident_csv": {
        "seq": "bigint",
        "arquivo": "string",
        "linha": "int",
        "texto": "string",
    },
    "incident_feed": {
        "seq": "bigint",
        **INCIDENT_FIELDS,
        "atualizado_em": "timestamp_ntz",
        "extraido_em": "timestamp_ntz",
    },
    "risk_log": _log_schema(
        numero="string", probabilidade="double", probabilidade_texto="string"
    ),
    "duration_log": _log_schema(numero="string", duracao_prevista="double"),
    "theme_labels": _log_schema(numero="string", tema="bigint"),
    "regime_labels": _log_schema(numero="string", regime="string"),
    "forecast_log": _log_schema(
        data_alvo="date",
        horizonte="string",
        turno="string",
        regime="string",
        previsto="bigint",
    ),
    "theme_names": {"tema": "bigint", "nome": "string", "saturacao": "boolean"},
}


def to_ddl(fields: dict[str, str]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in fields.items())


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


class Inputs(str):
    """A data directory path with optional table overrides (``replaced``) and an incident filter (``selection``).

    Every report accepts an instance as its ``data_dir``, which lets reports read tables written by this library.
    """

    replaced: dict[str, DataFrame]
    selection: Column | None

    def __new__(
        cls, folder: str, replaced: dict[str, DataFrame], selection: Column | None
    ) -> Self:
        inputs = super().__new__(cls, folder)
        inputs.replaced, inputs.selection = replaced, selection
        return inputs

    @classmethod
    def of(cls, data_dir: str) -> Self:
        return data_dir if isinstance(data_dir, cls) else cls(data_dir, {}, None)

    def replacing(self, **tables: DataFrame) -> Self:
        return type(self)(self, self.replaced | tables, self.selection)

    def selecting(self, selection: Column | None) -> Self:
        return type(self)(self, self.replaced, selection)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) with its declared schema.

    If ``data_dir`` is an ``Inputs``, apply its table overrides and incident filter.
    """
    inputs = Inputs.of(data_dir)
    df = inputs.replaced.get(name) or spark.read.schema(to_ddl(SCHEMAS[name])).parquet(
        table_path(data_dir, name)
    )
    if inputs.selection is None or "numero" not in df.columns:
        return df
    if "aberto" in df.columns:
        return df.filter(inputs.selection)
    return filter_log_by_incidents(df, read_incidents(spark, inputs))


def filter_log_by_incidents(log: DataFrame, incidents: DataFrame) -> DataFrame:
    """Return the log rows that match ``incidents``, after trimming any padding from the log's ticket numbers."""
    return log.withColumn("numero", F.trim("numero")).join(
        incidents.select("numero"), "numero", "left_semi"
    )


def read_catalog_table(spark: SparkSession, table: str, name: str) -> DataFrame:
    """Read a table or view from any catalog, such as a database's, and cast it to the schema of input ``name``."""
    return spark.table(table).select(
        *(
            F.col(field).cast(dtype).alias(field)
            for field, dtype in SCHEMAS[name].items()
        )
    )


def read_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incidents")
