"""Check that each job with a reference SQL query returns the same rows as that query."""

import pytest

from tests.support import assert_same_rows, explain_plan, collect_rows, run_sql
from vigia.catalog import discover_jobs
from vigia.plain_sql import load_sql, list_sql_files

JOBS_WITH_REFERENCE_SQL = [name for name in discover_jobs() if name in list_sql_files()]

# Physical plan operators that evaluate all row pairs or run row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_matches_reference_sql_on_sample_tables(spark, small_dir, name):
    assert_same_rows(
        collect_rows(discover_jobs()[name](spark, small_dir)),
        run_sql(load_sql(name), small_dir),
    )


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_matches_reference_sql_on_edge_cases_across_partitions(
    spark, many_partitions, awkward_dir, name
):
    expected = run_sql(load_sql(name), awkward_dir)
    assert expected
    result_df = discover_jobs()[name](spark, awkward_dir)
    assert_same_rows(collect_rows(result_df), expected)
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        if operator in explain_plan(result_df)
    ]
