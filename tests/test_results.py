"""Stored result sets, map layers and the field variants, on the small stored tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from sensorfield import config
from sensorfield.operators import field as fo
from sensorfield.plans import analyses, field_jobs, fields, results, series_jobs
from sensorfield.sources import tables as tb
from tests.oracle import assert_same_rows
from tests.test_cases import at, mobile


def test_a_rerun_replaces_results_and_a_stopped_run_changes_nothing(spark, sf0001, tmp_path, monkeypatch):
    tables = [tb.mobile_readings(spark, sf0001), tb.static_readings(spark, sf0001), tb.sensor_sites(spark, sf0001),
              tb.landmarks(spark, sf0001), tb.sensor_groups(spark, sf0001)]
    out = str(tmp_path / "results")
    first = {r.name: r for r in results.write_results(spark, *tables, out).collect()}
    assert set(first) == set(results.TITLES)
    for name in ("static_timeline", "map_features", "field_end_state"):
        job = getattr(series_jobs, name, None) or getattr(field_jobs, name)
        assert first[name].rows == job(spark, sf0001).count() == spark.read.parquet(first[name].path).count()

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(analyses, "mobile_drift", stop)
        results.write_results(spark, *tables, out)
    assert {r.name: r for r in results.current_results(spark, out).collect()} == first
    again = results.write_results(spark, *tables, out).collect()
    assert len(again) == len(first) and {r.name: r.rows for r in again} == {n: r.rows for n, r in first.items()}
    assert not {r.path for r in again} & {r.path for r in first.values()}


def test_map_layers(spark):
    # Made-up readings: a unit that stays, moves and returns, with one hot reading.
    rows = mobile(spark, [(0, at(1), 1, 20, -119.9, 0.1, "amy"), (1, at(1, 5), 1, 50000, -119.9, 0.1), (2, at(1, 10), 1, 20, -119.8, 0.1)])
    sites = spark.createDataFrame([(7, -119.85, 0.2)], "sensor_id long, lon double, lat double")
    marks = spark.createDataFrame([("General", "hospital", -119.95, 0.05)], "label string, kind string, lon double, lat double")
    found = analyses.map_features(rows, sites, marks)
    assert found.columns == list(analyses.MAP_COLUMNS)
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("trajectory", 1, 0, at(1), -119.9, 0.1, 20.0, None, "1 — amy", None),
        ("trajectory", 1, 2, at(1, 10), -119.8, 0.1, 20.0, None, "1 — amy", None),
        ("hotspot", 1, 1, at(1, 5), -119.9, 0.1, 50000.0, 1.0, "1 — amy", None),
        ("site", 7, None, None, -119.85, 0.2, None, None, "7", None),
        ("poi", None, None, None, -119.95, 0.05, None, None, "General", "hospital")], key=str)


@pytest.fixture(scope="module")
def series(spark, data_root):
    return field_jobs.field_series(spark, str(data_root / "sf0.001"))


def test_dense_series_fills_the_calendar(spark, sf0001, series):
    dense = field_jobs.field_series_dense(spark, sf0001)
    assert dense.count() == 120 * 15400 == dense.select("frame_ts", "ix", "iy").distinct().count()
    columns = ["frame_ts", "ix", "iy", "lon", "lat", "z", "z_clipped"]
    assert_same_rows(dense.where("z IS NOT NULL").select(columns).toPandas(), series.where("mode = 'excess'").select(columns).toPandas(), tol=1e-8)
    assert dense.where("z IS NULL AND z_clipped IS NOT NULL").count() == 0


def test_bounded_series_stays_within_its_error(spark, sf0001, series):
    """A point beyond eight kernel widths has a weight of exp(-32), next to a support of at least 0.35."""
    bounded = field_jobs.field_bounded(spark, sf0001)
    keys = ["mode", "frame_ts", "ix", "iy"]
    both = series.select(*keys, F.col("z").alias("exact")).join(bounded.select(*keys, "z"), keys, "full")
    points = fields.observation_points(tb.mobile_readings(spark, sf0001), tb.static_readings(spark, sf0001), tb.sensor_sites(spark, sf0001))
    n, largest = points.agg(F.sum("obs_weight"), F.max("value")).first()
    bound = 2 * n * largest * math.exp(-config.BOUNDED_REACH_SIGMAS ** 2 / 2) / config.MIN_SUPPORT
    worst = both.agg(F.max(F.coalesce(F.abs(F.col("exact") - F.col("z")), F.lit(math.inf)))).first()[0]
    assert worst <= bound


def test_approximate_scale_keeps_its_rank_error(spark):
    values = [float(i) for i in range(1, 50_001)]
    field = spark.createDataFrame([("excess", v) for v in values], "mode string, z double")
    for accuracy in (100, 10_000):
        row = fo.field_scale(spark, field, 0.99, {"excess": 6.0}, exact=False, accuracy=accuracy).first()
        assert row.n == len(values) and row.zmax in values and abs(row.zmax - 0.99 * len(values)) <= len(values) / accuracy + 1
