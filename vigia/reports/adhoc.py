"""SQL views over silver and the current predictions, with standard queries and a read-only console."""

from functools import reduce

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from vigia.operators.ranking import top
from vigia.reports.base import read_base
from vigia.reports.forecast_accuracy import with_actuals
from vigia.session import create_small_dataframe
from vigia.sources.logs import (
    read_forecasts,
    read_predicted_durations,
    read_regimes,
    read_risk_scores,
    read_themes,
)

# Each query selects a label, a count and a value.
STANDARD_QUESTIONS = {
    "top_itens": """
        SELECT item_configuracao, count(*), NULL FROM incidentes
        GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 5""",
    "produtos_violados": """
        SELECT produto, count(*), NULL FROM incidentes WHERE kpi_violado = 1
        GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 5""",
    "status": """
        SELECT status, count(*), NULL FROM incidentes WHERE status IS NOT NULL GROUP BY 1""",
    "ultimas_24h": """
        SELECT prioridade, count(*), NULL FROM incidentes
        WHERE prioridade IS NOT NULL AND aberto >= (SELECT max(aberto) - INTERVAL 24 HOURS FROM incidentes)
        GROUP BY 1""",
    "risco_produto": """
        SELECT produto, count(*), avg(100 * probabilidade) FROM previsao_sla JOIN incidentes USING (numero)
        GROUP BY 1""",
    "d7": """
        SELECT string(data_alvo), real, previsto FROM previsao_volume
        WHERE tipo = 'total' AND horizonte = 'D+7' AND previsto IS NOT NULL AND real IS NOT NULL""",
    "turno": """
        SELECT serie, sum(real), sum(double(previsto)) FROM previsao_volume
        WHERE tipo = 'turno' AND previsto IS NOT NULL AND real IS NOT NULL GROUP BY 1""",
}

# Default console query.
OVERVIEW = """
    SELECT regime, tema, count(*) AS incidentes, sum(kpi_violado) AS violacoes,
           avg(100 * probabilidade) AS risco_medio_pct, avg(duracao_prevista) / 3600 AS duracao_prevista_h
    FROM incidentes
    LEFT JOIN regimes USING (numero)
    LEFT JOIN temas USING (numero)
    LEFT JOIN previsao_sla USING (numero)
    LEFT JOIN previsao_duracao USING (numero)
    GROUP BY regime, tema"""

# Default chart query and maximum number of bars per chart.
VIOLATIONS_BY_PRODUCT = "SELECT produto, kpi_violado FROM incidentes"
CHART_BARS = 15

VIEWS = (
    "incidentes",
    "previsao_sla",
    "previsao_duracao",
    "temas",
    "regimes",
    "previsao_volume",
    "colunas",
)

# Leaf plan nodes whose rows are defined within the query itself.
_INLINE_SOURCE_NODES = (
    "OneRowRelation",
    "LocalRelation",
    "ResolvedInlineTable",
    "Range",
    "CTERelationRef",
    "UnionLoopRef",
)

# Plan nodes that would let a query run shell commands or arbitrary Java methods.
_SIDE_EFFECT_NODES = (
    "logical.ScriptTransformation",
    "expressions.CallMethodViaReflection",
    "expressions.TryReflect",
)


class StatementRefused(ValueError):
    """Raised when a statement is not a single read-only query over the allowed views."""


def register_views(
    spark: SparkSession, data_dir: str, with_labels: bool = True
) -> dict[str, DataFrame]:
    """Register the temp views and return them by name. The ``colunas`` view lists their columns and types.

    If ``with_labels`` is false, only incidents, risk scores and forecasts need to exist.
    """
    base_df = read_base(spark, data_dir)
    views = {"incidentes": base_df, "previsao_sla": read_risk_scores(spark, data_dir)}
    if with_labels:
        views["previsao_duracao"] = read_predicted_durations(spark, data_dir)
        views["temas"] = read_themes(spark, data_dir)
        views["regimes"] = read_regimes(spark, data_dir)
    views["previsao_volume"] = with_actuals(
        read_forecasts(spark, data_dir), base_df, views.get("regimes")
    )
    schema_rows = [
        (name, column, dtype)
        for name, view in views.items()
        for column, dtype in view.dtypes
    ]
    views["colunas"] = create_small_dataframe(
        spark, schema_rows, "visao string, coluna string, tipo string"
    )
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return views


def _reads_only_views(plan) -> bool:
    """Return whether an analyzed plan, including its subqueries, reads only from ``VIEWS`` or inline sources."""
    if plan.nodeName() == "View":
        return plan.isTempView() and plan.desc().identifier().table() in VIEWS
    subplans = plan.children().concat(plan.subqueries())
    is_allowed_node = (
        plan.children().nonEmpty() or plan.nodeName() in _INLINE_SOURCE_NODES
    )
    return is_allowed_node and all(
        _reads_only_views(subplans.apply(index)) for index in range(subplans.size())
    )


def run_read_only(spark: SparkSession, statement: str) -> DataFrame:
    """Run one read-only query over the views. Spark's parser validates it, so 'update' in a literal is allowed."""
    try:
        spark._jsparkSession.sessionState().sqlParser().parseQuery(
            statement.strip().rstrip(";")
        )
    except ParseException as error:
        raise StatementRefused(f"Only a single query can be run. {error}") from None
    result_df = spark.sql(statement)
    plan = result_df._jdf.queryExecution().analyzed()
    plan_json = plan.toJSON()
    if any(f'{name}"' in plan_json for name in _SIDE_EFFECT_NODES):
        raise StatementRefused("A query may not call scripts or Java methods.")
    if not _reads_only_views(plan):
        raise StatementRefused(f"A query may only read the views {', '.join(VIEWS)}.")
    return result_df


def adhoc_sql_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard analyst queries over the views, as examples to build on.

    Returns one row per query in ``STANDARD_QUESTIONS`` and label, with a count ``n`` and, for risk and forecasts, a
    ``valor``. The 24-hour window ends at the latest opening time in the data, so an old export still returns rows.
    """
    register_views(spark, data_dir, with_labels=False)
    result_dfs = [
        spark.sql(statement)
        .toDF("rotulo", "n", "valor")
        .select(
            F.lit(name).alias("pergunta"), "rotulo", "n", F.col("valor").cast("double")
        )
        for name, statement in STANDARD_QUESTIONS.items()
    ]
    return reduce(DataFrame.union, result_dfs)


def adhoc_sql_console(
    spark: SparkSession, data_dir: str, statement: str = OVERVIEW
) -> DataFrame:
    """Run ad hoc SQL over silver and the current predictions, rejecting writes and reads from other sources.

    ``SELECT * FROM colunas`` lists the views and their columns. The default statement returns an overview of
    volume, violations, risk and predicted duration per regime and theme.
    """
    register_views(spark, data_dir)
    return run_read_only(spark, statement)


def select_top_bars(df: DataFrame) -> DataFrame:
    """Aggregate any DataFrame by label and return the largest chart bars. See ``adhoc_sql_chart``."""
    is_numeric = [isinstance(field.dataType, NumericType) for field in df.schema]
    label_index = 0 if all(is_numeric) else is_numeric.index(False)
    label, is_numeric[label_index] = df[label_index].cast("string"), False
    measure = F.sum(df[is_numeric.index(True)]) if any(is_numeric) else F.count("*")
    bars_df = (
        df.filter(label.isNotNull())
        .groupBy(label.alias("rotulo"))
        .agg(measure.cast("double").alias("valor"))
    )
    return top(bars_df, CHART_BARS, [F.desc("valor"), "rotulo"])


def adhoc_sql_chart(
    spark: SparkSession, data_dir: str, statement: str = VIOLATIONS_BY_PRODUCT
) -> DataFrame:
    """Aggregate an ad hoc query result of any size into the top 15 bars of a chart.

    Labels come from the first non-numeric column, or the first column if all are numeric. The first remaining
    numeric column is summed per label; if there is none, rows are counted.
    """
    return select_top_bars(adhoc_sql_console(spark, data_dir, statement))
