"""Check query plans for column pruning, predicate pushdown and shuffles, which results on small data cannot reveal."""

import re

import pytest

from tests.support import at, explain_plan
from vigia.catalog import discover_jobs
from vigia.sources.tables import read_incidents
from vigia.text.cleaning import with_clean_words
from vigia.warehouse.gold import kpi_by_team
from vigia.warehouse.silver import read_silver


def scanned_columns(plan):
    return [
        set(re.findall(r"(\w+):", fields))
        for fields in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_silver_and_title_cleaning_avoid_shuffles_and_python_udfs(spark, small_dir):
    for df in (
        read_silver(spark, small_dir),
        with_clean_words(read_incidents(spark, small_dir)),
    ):
        assert count_shuffles(explain_plan(df)) == 0 and "Python" not in explain_plan(
            df
        )


def test_gold_prunes_columns_through_silver(spark, small_dir):
    plan = explain_plan(kpi_by_team(read_silver(spark, small_dir)))
    required_columns = {
        "grupo_designado",
        "aberto",
        "duracao",
        "prioridade",
        "entrou_kpi",
        "kpi_violado",
    }
    assert scanned_columns(plan) == [required_columns] and count_shuffles(plan) == 1


@pytest.mark.parametrize(
    "name", ["item_mtbf", "item_day_matrix", "weekly_repeat_rate", "theme_trend"]
)
def test_opening_date_filter_is_pushed_down(spark, small_dir, name):
    pushed_filters = " ".join(
        re.findall(
            r"PushedFilters: .*", explain_plan(discover_jobs()[name](spark, small_dir))
        )
    )
    assert (
        "GreaterThanOrEqual(aberto" in pushed_filters
        and "LessThan(aberto" in pushed_filters
    )


@pytest.mark.parametrize("name", ["deadline_bands", "category_effort"])
def test_resolution_date_filter_is_pushed_down_to_single_scan(spark, tables, name):
    plan = explain_plan(
        discover_jobs()[name](
            spark,
            tables(
                incidents=[{"aberto": at("2025-12-01"), "encerrado": at("2025-12-02")}]
            ),
        )
    )
    (pushed_filters,) = re.findall(r"PushedFilters: .*", plan)
    for end_col in ("resolvido", "encerrado"):
        assert (
            f"GreaterThanOrEqual({end_col}" in pushed_filters
            and f"LessThan({end_col}" in pushed_filters
        )


@pytest.mark.parametrize(
    "name",
    [
        "error_budget_burn",
        "handover_by_team",
        "hourly_flow_anomalies",
        "monthly_ola_scorecard",
        "numeric_correlations",
        "product_pareto",
        "seasonality_grid",
        "shift_priority_matrix",
        "team_shift_deviation",
    ],
)
def test_report_scans_incidents_once_and_prunes_id_and_title(spark, small_dir, name):
    (columns,) = scanned_columns(explain_plan(discover_jobs()[name](spark, small_dir)))
    assert not columns & {"numero", "descricao_resumida"}
