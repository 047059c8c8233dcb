"""Data quality rules from the silver data dictionary, with a report and a gate that fails invalid loads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.domain import PRIORITIES, STATUSES
from vigia.functions.expressions import built_once, alias_columns
from vigia.operators.ranking import global_window
from vigia.sources.store import Store
from vigia.sources.tables import read_table
from vigia.warehouse.bronze import parse_records
from vigia.warehouse.silver import SILVER_FLAGS, SILVER_VALUES, read_silver, to_silver

REQUIRED_COLUMNS = [
    name for name in SILVER_VALUES if name not in ("numero", "incidente_pai")
]
DOMAINS = {
    "prioridade": PRIORITIES,
    "status": STATUSES,
    "entrou_kpi": ("SIM", "NAO"),
    "kpi_violado_texto": ("SIM", "NAO", "NAO_APLICAVEL"),
}


class QualityError(RuntimeError):
    """Raised when silver fails data quality checks. ``broken`` maps each failed rule to its violation count."""

    def __init__(self, broken: dict[str, int]):
        super().__init__(
            "Broken rules: "
            + ", ".join(f"{rule} ({count})" for rule, count in broken.items())
        )
        self.broken = broken


@built_once
def row_rules() -> dict[str, Column]:
    """Return the violation condition for each row-level rule, keyed by rule name."""
    return {
        **{f"nulo:{name}": F.isnull(name) for name in REQUIRED_COLUMNS},
        **{
            f"dominio:{name}": ~F.col(name).isin(*values)
            for name, values in DOMAINS.items()
        },
        **{f"flag:{name}": ~F.col(name).isin(0, 1) for name in SILVER_FLAGS},
        "datas": F.col("encerrado") < F.col("aberto"),
    }


def count_violations(silver_df: DataFrame) -> DataFrame:
    """Return the violation count (``violacoes``) for each rule (``regra``).

    All rules except the duplicate key check share a single scan and do not shuffle input rows.
    """
    count_exprs = {"vazia": (F.count("*") == 0).cast("bigint")}
    count_exprs |= {
        name: F.count_if(is_violated) for name, is_violated in row_rules().items()
    }
    rule_counts_df = silver_df.agg(*alias_columns(count_exprs)).unpivot(
        [], None, "regra", "violacoes"
    )
    duplicate_keys_df = silver_df.groupBy("numero").count().filter("count > 1")
    return rule_counts_df.union(
        duplicate_keys_df.agg(F.lit("duplicados"), F.count("*"))
    )


def enforce_quality(silver_df: DataFrame) -> None:
    """Raise a ``QualityError`` listing all failed rules, if any."""
    if violations := count_violations(silver_df).filter("violacoes > 0").collect():
        raise QualityError(dict(sorted(violations)))


def build_quality_report(silver_df: DataFrame, source: str) -> DataFrame:
    """Return violation counts per rule, labeled with ``source`` and an overall pass/fail flag."""
    passed = F.every(F.col("violacoes") == 0).over(global_window())
    return count_violations(silver_df).select(
        F.lit(source).alias("fonte"), "*", passed.alias("aprovado")
    )


def silver_quality_gate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate both exports against the data dictionary and report the result of every rule.

    Returns one row per export (``fonte``) and rule: non-empty table, unique ticket numbers, required columns,
    allowed values, 0/1 flags and close time not before open time. ``aprovado`` is true if the export passed all
    rules. This job only writes a report to ``relatorio_qualidade``; call ``enforce_quality`` to fail a load.
    """
    typed_report_df = build_quality_report(read_silver(spark, data_dir), "incidents")
    csv_report_df = build_quality_report(
        to_silver(parse_records(read_table(spark, data_dir, "incident_csv"))),
        "incident_csv",
    )
    return Store(spark, out_dir).save(
        "relatorio_qualidade", typed_report_df.union(csv_report_df)
    )
