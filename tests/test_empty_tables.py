"""Test job behaviour on the initial run, when all input tables are empty."""

import pytest
from vigia.plans.warehouse_run import warehouse_daily_run
from vigia.warehouse.quality import QualityError


def test_warehouse_run_raises_quality_error_on_empty_export(spark, empty_dir):
    with pytest.raises(QualityError, match="vazia"):
        warehouse_daily_run(spark, empty_dir)
