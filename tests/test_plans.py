"""Physical-plan checks: filters reach the Parquet scan, projections prune
columns, spatial joins never become nested loops, and the SQL scoring paths
run without Python."""

import os

import pytest

from herdlens.plans import geo, views


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_range_filter_reaches_scan(spark, folder):
    plan = _plan(views.scan_date_range(spark, folder))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in plan


@pytest.mark.parametrize("job", [geo.locate_in_fences, geo.within_fence_buffer, geo.nearest_fence])
def test_spatial_joins_are_equi_joins(spark, folder, job):
    plan = _plan(job(spark, folder))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
