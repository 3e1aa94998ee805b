"""Tests for the warehouse jobs. All malformed extracts are synthetic."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tests.support import collect_sorted_tuples
from wattyard.errors import DataError
from wattyard.sources.tables import Business
from wattyard.warehouse import marts, queries
from wattyard.warehouse.live import live_dashboard


@pytest.mark.parametrize("cost", ["-0.1", "100.01", "NaN", "0.0000001"])
def test_rejects_invalid_cost(cost):
    with pytest.raises(ValueError, match="cost per kWh"):
        marts.validate_cost(cost)


def test_live_dashboard_runs_without_cost_and_supports_strict_mode(spark, odd_dir):
    business = Business.read(spark, odd_dir)

    area_metrics = live_dashboard(business).filter(
        "section = 'ads_area_cost' AND value IS NOT NULL"
    )

    assert set(collect_sorted_tuples(area_metrics, "metric")) == {("revenue",)}
    with pytest.raises(DataError, match="unknown_user"):
        live_dashboard(business, strict=True)
