"""The daily warehouse load: text export, bronze, silver, validation and gold."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.functions.expressions import or_zero
from vigia.operators.joins import broadcast_if_small
from vigia.plans.stages import run_stages
from vigia.session import checkpoint, run_concurrently
from vigia.sources.store import Store
from vigia.sources.tables import read_table, table_path
from vigia.warehouse.bronze import load_bronze
from vigia.warehouse.controls import LoadError, check_count, with_audit_columns
from vigia.warehouse.gold import GOLD_TABLES, load_gold
from vigia.warehouse.quality import enforce_quality, row_rules
from vigia.warehouse.silver import SILVER_COLUMNS, to_silver

RETRIES = 2

# SQL aggregates for each table's (incident count, violation count) control totals.
_CONTROL_TOTALS = {
    "bronze": (None, None),
    "rejeitados": (None, None),
    "quarentena": (None, None),
    "silver": ("count(*)", "sum(kpi_violado)"),
    "kpi_por_equipe": ("sum(total_incidentes)", "sum(total_violacoes)"),
    "kpi_por_prioridade": ("sum(total_incidentes)", "sum(total_violacoes)"),
    "incidentes_diarios": ("sum(total_abertos)", "sum(total_violacoes_kpi)"),
}


def validate_bronze(bronze: DataFrame) -> DataFrame:
    """Convert bronze to the silver schema and list each row's failed rules in ``motivos`` (empty if valid)."""
    versions_df = bronze.groupBy("numero").agg(
        F.max("seq").alias("last_seq"), F.count("*").alias("deliveries")
    )
    duplicates_df = broadcast_if_small(
        versions_df.filter("deliveries > 1").drop("deliveries")
    )
    rules = {
        "nulo:numero": F.isnull("numero"),
        "substituido": F.col("seq") < F.col("last_seq"),
        **row_rules(),
    }
    reasons = F.concat_ws(
        ",", *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
    return (
        to_silver(bronze, "seq")
        .join(duplicates_df, "numero", "left")
        .withColumn("motivos", reasons)
        .drop("last_seq")
    )


def silver_stage(store: Store) -> dict[str, int]:
    """Split stored bronze into silver and quarantine, and check that no row is lost."""
    bronze = store.read("bronze")
    flagged_df = validate_bronze(bronze)
    valid_df = with_audit_columns(
        flagged_df.filter("motivos = ''").select(SILVER_COLUMNS)
    )
    silver_count, quarantine_count, bronze_count = run_concurrently(
        store.spark,
        [
            lambda: store.save("silver", valid_df).count(),
            lambda: store.save(
                "quarentena", flagged_df.filter("motivos != ''")
            ).count(),
            bronze.count,
        ],
    )
    check_count("silver", silver_count, bronze_count - quarantine_count)
    return {"silver": silver_count, "quarentena": quarantine_count}


def validation_stage(store: Store) -> dict[str, int]:
    """Fail the run if the silver table violates any data quality rule."""
    enforce_quality(store.read("silver"))
    return {}


def gold_stage(store: Store) -> dict[str, int]:
    """Rebuild the three gold tables from stored silver."""
    tasks = [
        partial(load_gold, store.read("silver"), store, name) for name in GOLD_TABLES
    ]
    return dict(zip(GOLD_TABLES, run_concurrently(store.spark, tasks)))


def _total(agg_expr: str | None) -> Column:
    return or_zero(F.expr(agg_expr)) if agg_expr else F.lit(None).cast("bigint")


def compute_control_totals(store: Store) -> DataFrame:
    """Return each table's row, incident and violation counts for reconciliation across layers."""
    summary_dfs = [
        store.read(name).agg(
            F.lit(name).alias("tabela"),
            F.count("*").alias("linhas"),
            _total(incidents_expr).alias("incidentes"),
            _total(violations_expr).alias("violacoes"),
        )
        for name, (incidents_expr, violations_expr) in _CONTROL_TOTALS.items()
    ]
    return reduce(DataFrame.union, summary_dfs)


def reconcile(totals_df: DataFrame) -> None:
    """Raise ``LoadError`` unless silver and quarantine counts sum to bronze and all gold totals match silver."""
    totals = {row.tabela: row for row in totals_df.collect()}
    check_count(
        "silver",
        totals["silver"].linhas,
        totals["bronze"].linhas - totals["quarentena"].linhas,
    )
    for name in GOLD_TABLES:
        if (totals[name].incidentes, totals[name].violacoes) != (
            totals["silver"].incidentes,
            totals["silver"].violacoes,
        ):
            raise LoadError(
                f"{name} does not account for the incidents and violations of silver."
            )


def warehouse_daily_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the text export through bronze, silver and validation to the three gold tables.

    Rows that fail a quality rule, lack a ticket number or are superseded by a later version go to ``quarentena``
    with their reasons. If stored silver still fails validation, the run stops and gold is left unchanged. Other
    stage failures are retried twice, and a rerun with the same ``out_dir`` resumes from the failed stage.
    Returns one row of reconciled control totals per stored table.
    """
    store = Store(spark, out_dir)
    steps = [
        {"bronze": partial(load_bronze, read_table(spark, data_dir, "incident_csv"))},
        {"silver": silver_stage},
        {"validation": validation_stage},
        {"gold": gold_stage},
    ]
    run_stages(store, "armazem", table_path(data_dir, "incident_csv"), steps, RETRIES)
    totals_df = checkpoint(compute_control_totals(store))
    reconcile(totals_df)
    return totals_df
