"""Plan checks: pushed-down scans, no Python evaluation outside the exact field, no points-by-grid
cross join, and no window over a whole sensor."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sensorfield.plans import field_jobs, fields, regions, series_jobs
from sensorfield.sources import tables as tb


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def unstored(monkeypatch):
    """Jobs return the plan that computes their table, not that of reading the stored copy."""
    for jobs in (series_jobs, field_jobs, fields):
        monkeypatch.setattr(jobs, "cut_lineage", lambda df, spark, name: df)


@pytest.mark.parametrize("name", ["mobile_drift", "cusum_per_sensor", "thin_trajectory", "order_series",
                                  "static_drift", "map_features", "trajectory_paths", "static_bands"])
def test_series_plans_stay_in_the_jvm(spark, sf001, name):
    text = plan(getattr(series_jobs, name)(spark, sf001))
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    assert "FlatMapGroupsInPandas" not in text
    assert "PushedFilters" in text


@pytest.mark.parametrize("name", ["cusum_per_sensor", "thin_trajectory", "order_series", "static_drift"])
def test_sensor_windows_are_split_into_pieces(spark, sf001, name):
    text = plan(getattr(series_jobs, name)(spark, sf001))
    for line in text.splitlines():
        if "Window [" in line and "partitionBy" not in line:
            # Row-level windows partition by sensor and time piece.
            assert "_piece" in line or "sum(_total" in line or "lag(_last" in line, line


@pytest.mark.parametrize("name", ["field_series", "field_bounded", "field_end_state", "gaussian_field"])
def test_fields_have_no_points_by_grid_cross_join(spark, sf001, name):
    text = plan(getattr(field_jobs, name)(spark, sf001))
    assert "CartesianProduct" not in text
    # The node table is never generated, so it cannot be joined with the points.
    assert "Range (0, 15400" not in text


def test_bounded_field_has_no_python(spark, sf001):
    text = plan(field_jobs.field_bounded(spark, sf001))
    assert "FlatMapGroupsInPandas" not in text and "ArrowEvalPython" not in text


def test_the_hour_of_a_reading_is_worked_out_once(spark, sf001):
    nodes = spark.createDataFrame([(0, 0, 0, 0)], "frame int, ix int, iy int, area long")
    assert plan(regions.area_visitors(tb.mobile_readings(spark, sf001), nodes)).count("timestampdiff") == 1


@pytest.mark.parametrize(("job", "scans"), [
    (field_jobs.observation_value, 2), (field_jobs.observation_points, 5)])
def test_tables_are_not_scanned_more_often_than_needed(spark, sf001, job, scans):
    # Without adaptive execution the plan shows beforehand which shuffles are used twice.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert plan(job(spark, sf001)).count("FileScan parquet") == scans
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
