"""Silver layer: incidents with nulls filled, presence flags and a final SLA violation status.

Most nulls are meaningful: automatic alerts have no classification, and self-closed alerts have no resolution.
Each null is filled with a default that explains it, and a ``tem_...`` flag records whether a value was present.

All transformations are row-level, so silver requires no shuffle, and downstream predicate pushdown and
column pruning still apply to the raw table scan.
"""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vigia.domain import AUTO_CLOSED, SELF_CLOSED
from vigia.functions.expressions import built_once, lookup
from vigia.functions.incident import deadline_hours, is_self_closed
from vigia.functions.strings import equals_ignore_case
from vigia.session import materialize, run_concurrently
from vigia.sources.store import Store
from vigia.sources.tables import INCIDENT_FIELDS, Inputs, read_incidents, read_table
from vigia.warehouse.controls import AUDIT_COLUMNS, check_count, with_audit_columns

# Maps each flag to the raw column whose presence it records.
PRESENCE_FLAGS = {
    "tem_resolucao": "resolvido",
    "tem_pai": "incidente_pai",
    "tem_produto": "produto",
    "tem_categoria": "categoria",
    "tem_subcategoria": "subcategoria",
    "tem_item_config": "item_configuracao",
}

# Default closing code by status, for tickets without an explicit code.
AUTOMATIC_CLOSING_CODES = {
    SELF_CLOSED: "AUTO_SEM_INTERVENCAO",
    AUTO_CLOSED: "AUTO_ENCERRADO",
}

SILVER_VALUES = [
    *(name for name in INCIDENT_FIELDS if name != "kpi_violado"),
    "kpi_violado_texto",
]
SILVER_FLAGS = [*PRESENCE_FLAGS, "tem_cf", "kpi_violado", "kpi_nao_aplicavel"]
SILVER_COLUMNS = SILVER_VALUES + SILVER_FLAGS


def _flag(condition: Column) -> Column:
    return condition.eqNullSafe(True).cast("int")


def _presence_flags() -> dict[str, Column]:
    flags = {
        flag: F.isnotnull(source).cast("int") for flag, source in PRESENCE_FLAGS.items()
    }
    return flags | {"tem_cf": _flag(F.col("codigo_fechamento") != "Outro")}


def _fill_expressions(closing_code: Column) -> dict[str, Column]:
    """Return null-filling expressions by column. A ``closing_code`` of 'outro' (any case) is treated as missing."""
    resolved_at = F.coalesce("resolvido", "encerrado")
    is_alert = F.col("aberto_por") == "Monitoramento"
    product = F.coalesce(
        "produto",
        F.when(is_alert, "MONITORING_AUTO").otherwise("MANUAL_NAO_CLASSIFICADO"),
    )
    is_monitored = product.contains("MONITORING")
    category = F.coalesce(
        "categoria",
        F.when(is_monitored, "INFRA_Monitoramento").otherwise(
            "NAO_CLASSIFICADO_OUTROS"
        ),
    )
    explicit_code = F.when(
        ~equals_ignore_case(closing_code, ["outro"]), F.col("codigo_fechamento")
    )
    is_unsolved = is_self_closed() | resolved_at.isNull()
    return {
        "resolvido": resolved_at,
        "produto": product,
        "categoria": category,
        "subcategoria": F.coalesce("subcategoria", F.concat(category, F.lit("_Geral"))),
        "item_configuracao": F.coalesce("item_configuracao", F.lit("SEM_IC")),
        "codigo_fechamento": F.coalesce(
            explicit_code, lookup("status", AUTOMATIC_CLOSING_CODES, "NAO_DOCUMENTADO")
        ),
        "solucao": F.coalesce(
            "solucao", F.when(is_unsolved, "SEM_SOLUCAO").otherwise("NAO_DOCUMENTADA")
        ),
    }


def exceeds_deadline() -> Column:
    """Return whether ``duracao`` exceeds the SLA deadline; null for a missing duration or non-standard priority."""
    return F.col("duracao") > 3600 * deadline_hours()


@built_once
def _silver_columns() -> list[Column]:
    filled_sla_status = F.coalesce(
        "kpi_violado", F.when(exceeds_deadline(), "SIM").otherwise("NAO")
    )
    sla_status = F.when(F.col("entrou_kpi") == "NAO", "NAO_APLICAVEL").otherwise(
        filled_sla_status
    )
    column_exprs = {
        **_fill_expressions(closing_code=F.trim("codigo_fechamento")),
        **_presence_flags(),
        "kpi_violado_texto": sla_status,
        "kpi_violado": _flag(sla_status == "SIM"),
        "kpi_nao_aplicavel": _flag(sla_status == "NAO_APLICAVEL"),
    }
    return [
        column_exprs[name].alias(name) if name in column_exprs else F.col(name)
        for name in SILVER_COLUMNS
    ]


def to_silver(raw_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Transform raw incidents to the silver schema, prepending ``passthrough_cols``."""
    return raw_df.select(*passthrough_cols, *_silver_columns())


def inputs_from_silver(silver_df: DataFrame) -> dict[str, DataFrame]:
    """Build replacement input tables from stored silver, using its flags to restore nulls in the raw incidents."""
    flags = PRESENCE_FLAGS | {"tem_cf": "codigo_fechamento"}
    restore_exprs = {
        name: F.when(F.col(flag) == 1, F.col(name)) for flag, name in flags.items()
    }
    restore_exprs |= {
        "kpi_violado": F.when(
            ~F.col("entrou_kpi").eqNullSafe("NAO"), F.col("kpi_violado_texto")
        )
    }
    raw_df = silver_df.withColumns(restore_exprs).select(
        *INCIDENT_FIELDS, F.lit(None).cast("timestamp_ntz").alias("dt_carga")
    )
    return {"silver": silver_df.select(SILVER_COLUMNS), "incidents": raw_df}


def read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored silver table if the inputs provide one; otherwise derive it from the raw table."""
    if "silver" in Inputs.of(data_dir).replaced:
        return read_table(spark, data_dir, "silver")
    return to_silver(read_incidents(spark, data_dir))


def load_silver(raw_df: DataFrame, store: Store) -> DataFrame:
    """Overwrite the ``silver`` table, check its row count against the source, and return its silver columns."""
    stored_df = store.save("silver", with_audit_columns(to_silver(raw_df)))
    check_count(
        "silver", *run_concurrently(store.spark, [stored_df.count, raw_df.count])
    )
    return stored_df.drop(*AUDIT_COLUMNS)


def silver_incidents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the raw incidents and write the silver table shared by all reports and models.

    Returns one row per incident. ``kpi_violado_texto`` holds the SLA violation status: 'NAO_APLICAVEL' for
    incidents excluded from the KPI, otherwise the ticket system's value or, if that is null, one computed from
    the duration. The stored table also includes the load timestamp and user.
    """
    return load_silver(read_incidents(spark, data_dir), Store(spark, out_dir))


def with_derived_columns(raw_df: DataFrame) -> DataFrame:
    """Fill nulls as in silver and add the flags, the opening year and month, and the audit columns."""
    derived_exprs = {
        **_fill_expressions(closing_code=F.col("codigo_fechamento")),
        **_presence_flags(),
        "kpi_violado": _flag(F.col("kpi_violado") == "SIM"),
        "kpi_nao_aplicavel": _flag(F.col("entrou_kpi") == "NAO"),
        "ano_abertura": F.year("aberto"),
        "mes_abertura": F.month("aberto"),
    }
    return with_audit_columns(raw_df.withColumns(derived_exprs))


def derived_columns_two_sinks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write enriched incidents to both a table and CSV, for tools that support only one of the two.

    Nulls are filled as in silver, but closing codes are not trimmed and SLA status is not recomputed, so
    violations come only from the ticket system. Returns the main columns read back from the CSV.
    """
    store = Store(spark, out_dir)
    enriched_df = with_derived_columns(read_incidents(spark, data_dir))
    # Collect row counts with observations so each output is scanned only once.
    table_obs = Observation()
    csv_obs = Observation()
    count_expr = F.count("*").alias("rows")
    table_df = store.save("incidentes_derivados", enriched_df)
    store.export("incidentes_derivados_csv", table_df.observe(table_obs, count_expr))
    csv_df = store.read_export("incidentes_derivados_csv").select(
        "numero",
        "produto",
        "codigo_fechamento",
        "descricao_resumida",
        "kpi_violado",
        "kpi_nao_aplicavel",
        "ano_abertura",
        "mes_abertura",
    )
    materialized_df, table_row_count = run_concurrently(
        spark,
        [
            lambda: materialize(csv_df.observe(csv_obs, count_expr)),
            lambda: table_obs.get["rows"],
        ],
    )
    check_count("incidentes_derivados_csv", csv_obs.get["rows"], table_row_count)
    return materialized_df
