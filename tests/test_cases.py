"""Hand-worked cases for ties, boundaries and fallbacks, on small rows built here."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from itertools import groupby

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sensorfield import config
from sensorfield.operators import baselines as bl
from sensorfield.operators import field as fo
from sensorfield.operators import pieces
from sensorfield.operators import series as ser
from sensorfield.operators import stats, tracks
from sensorfield.plans import analyses, field_jobs, fields

MOBILE = "seq long, ts timestamp_ntz, sensor_id long, lon double, lat double, cpm double, user_id string"
T0 = datetime(2020, 4, 6, 0, 0, 0)


def at(h, m=0, s=0, day=6):
    return datetime(2020, 4, day, h, m, s)


def mobile(spark, rows):
    out = []
    for r in rows:
        seq, ts, sid, cpm = r[:4]
        lon = r[4] if len(r) > 4 else -119.9
        lat = r[5] if len(r) > 5 else 0.1
        user = r[6] if len(r) > 6 else None
        out.append((seq, ts, sid, lon, lat, float(cpm), user))
    return spark.createDataFrame(out, MOBILE)


def test_thin_minmax_ties(spark):
    cpms = [5, 1, 9, 1, 9, 7, 3, 3]
    times = [at(1, 0, s) for s in range(5)] + [at(1, 1, 0)] + [at(1, 2, 0), at(1, 2, 1)]
    df = mobile(spark, [(i, t, 1, c) for i, (t, c) in enumerate(zip(times, cpms))])
    kept = sorted(r.seq for r in ser.thin_minmax(df, timedelta(minutes=1)).collect())
    assert kept == [1, 2, 5, 6]
    again = ser.thin_minmax(ser.thin_minmax(df, timedelta(minutes=1)), timedelta(minutes=1))
    assert sorted(r.seq for r in again.collect()) == kept


def test_stored_thinned_readings_serve_the_timeline_and_the_map(spark):
    rows = mobile(spark, [(i, at(1, 0, 2 * i), 1 + i % 2, c) for i, c in enumerate([50, 2000, 40, 3000, 45, 1000, 99, 5000] * 3)])
    thinned = ser.thin_minmax(rows.drop("user_id"), timedelta(seconds=30))
    sites = spark.createDataFrame([], "sensor_id long, lon double, lat double")
    landmarks = spark.createDataFrame([], "label string, kind string, lon double, lat double")
    for build in (analyses.mobile_timeline, lambda m, **kept: analyses.map_features(m, sites, landmarks, **kept)):
        plain, reused = (sorted(map(str, build(rows, **kept).collect())) for kept in ({}, {"thinned": thinned}))
        assert plain == reused and plain


def test_thin_trajectory_returns(spark):
    a, b = (-119.9, 0.1), (-119.8, 0.12)
    pos = [a, a, b, b, a]
    # Rows 20 minutes apart, so they fall in different time pieces and the carry is exercised.
    df = mobile(spark, [(i, at(1) + timedelta(minutes=20 * i), 3, 20, p[0], p[1]) for i, p in enumerate(pos)])
    kept = sorted(r.seq for r in tracks.thin_trajectory(df).collect())
    assert kept == [0, 2, 4]


def test_confidence_band(spark):
    df = spark.createDataFrame([(0, at(3, 1), 1, 10.0), (1, at(3, 2), 1, 20.0), (2, at(3, 3), 1, 30.0),
                                (3, at(4, 1), 1, 7.0)], "seq long, ts timestamp_ntz, sensor_id long, cpm double")
    rows = {r.bin_start: r for r in stats.confidence_band(df).collect()}
    r = rows[at(3)]
    assert (r.n, r.mean, r.std) == (3, 20.0, 10.0)
    assert r.ci0 == pytest.approx(8.683935, abs=1e-6) and r.ci1 == pytest.approx(31.316065, abs=1e-6)
    one = rows[at(4)]
    assert (one.std, one.ci0, one.ci1) == (0.0, 7.0, 7.0)


def test_sensor_labels(spark):
    # Made-up user handles for the test.
    df = mobile(spark, [(0, at(1), 1, 20, -119.9, 0.1, None), (1, at(2), 1, 20, -119.9, 0.1, "zed"),
                        (2, at(3), 1, 20, -119.9, 0.1, "amy"), (3, at(1), 2, 20, -119.9, 0.1, None),
                        (4, at(2), 2, 20, -119.9, 0.1, "NA")])
    labels = {r.sensor_id: r.label for r in tracks.sensor_labels(df).collect()}
    assert labels == {1: "1 — zed", 2: "2"}


def test_mobile_drift_cases(spark):
    df = mobile(spark, [(0, at(5, 0, 0), 1, 10), (1, at(5, 0, 20), 1, 20), (2, at(5, 0, 40), 1, 60),
                        (3, at(6, 0, 0), 1, 50), (4, at(7), 2, 30), (5, at(5), 3, -1), (6, at(5, 30), 3, 1)])
    out = {r.seq: r for r in analyses.mobile_drift(df).collect()}
    assert sorted(out) == [0, 2, 3, 4, 5, 6]
    assert out[0].baseline == pytest.approx(30.0)
    assert [round(out[s].cusum, 6) for s in (0, 2, 3)] == [-20.0, 10.0, 30.0]
    assert out[4].baseline == pytest.approx(25.86) and out[4].cusum == pytest.approx(4.14)
    assert out[5].cusum == pytest.approx(-26.86) and out[6].cusum == pytest.approx(-51.72)


def test_cusum_pooled_case(spark):
    df = spark.createDataFrame([(0, at(1), 1, 10.0), (1, at(2), 1, 20.0), (2, at(1), 4, 60.0)],
                               "seq long, ts timestamp_ntz, sensor_id long, cpm double")
    out = {r.seq: r for r in bl.cusum_pooled(df).collect()}
    assert out[0].baseline == 30.0
    assert [out[s].cusum for s in (0, 1, 2)] == [-20.0, -30.0, 30.0]


def test_cusum_pooled_without_early_rows(spark):
    df = spark.createDataFrame([(0, at(1, day=9), 1, 10.0)], "seq long, ts timestamp_ntz, sensor_id long, cpm double")
    r = bl.cusum_pooled(df).collect()[0]
    assert r.baseline is None and r.cusum is None


def test_observation_values(spark):
    df = spark.createDataFrame([(0, 1, 30.0, 20.0), (1, 1, 24.0, 20.0), (2, 1, -3.0, 20.0)],
                               "seq long, sensor_id long, cpm double, baseline double")
    m = {(r.seq, r.mode): r.value for r in fields.with_modes(df, config.MOBILE_DEADBAND, 1.0).collect()}
    assert [m[(s, "excess")] for s in range(3)] == [5.5, 0.0, 0.0]
    assert [m[(s, "raw")] for s in range(3)] == [30.0, 24.0, 0.0]
    s = {(r.seq, r.mode): r.value for r in fields.with_modes(df, config.STATIC_DEADBAND, 1.6).collect()}
    assert [s[(i, "excess")] for i in range(3)] == [7.5, 1.5, 0.0]


@pytest.mark.parametrize(("readings", "expected"), [
    # Sensor 2 is silent early and sensor 3 averages zero: both take the mean of all early rows.
    ([(1, 1, 10.0), (1, 9, 90.0), (2, 9, 50.0), (3, 1, 5.0), (3, 2, -5.0)], {1: 10.0, 2: 10 / 3, 3: 10 / 3}),
    # Nobody is heard early: the mean of all rows.
    ([(1, 9, 10.0), (2, 9, 20.0)], {1: 15.0, 2: 15.0}),
    ([], {}),
])
def test_baselines_with_pooled_fallback(spark, readings, expected):
    rows = [(sensor, datetime(2020, 4, 6, hour), cpm) for sensor, hour, cpm in readings]
    df = spark.createDataFrame(rows, "sensor_id long, ts timestamp_ntz, cpm double")
    found = bl.with_pooled_fallback(df, df, datetime(2020, 4, 6, 6)).collect()
    assert len(found) == len(rows)
    assert {r.sensor_id: r.baseline for r in found} == pytest.approx(expected)


def test_log_safe_and_severity(spark):
    df = spark.createDataFrame([(-3.0,), (0.0,), (0.05,), (2.0,)], "cpm double")
    assert [r.cpm_log for r in ser.with_log_safe(df).collect()] == [0.1, 0.1, 0.05, 2.0]
    hot = spark.createDataFrame([(1000.0,), (25500.0,), (80000.0,)], "cpm double")
    sev = [r.severity for r in ser.with_severity(hot).collect()]
    assert sev[0] == 0.0 and sev[1] == pytest.approx(0.659754, abs=1e-6) and sev[2] == 1.0


def test_assign_frames_boundaries(spark):
    df = spark.createDataFrame([(0, at(2)), (1, at(2, 0, 1)), (2, at(23, 30, day=10))], "seq long, ts timestamp_ntz")
    frames = fo.Frames()
    got = {}
    for r in fo.assign_frames(df, frames).select("seq", frames.frame_ts(F.col("frame")).alias("t")).collect():
        got.setdefault(r.seq, []).append(r.t)
    assert sorted(got[0]) == [at(2), at(3)]
    assert sorted(got[1]) == [at(3), at(4)]
    assert 2 not in got


def test_frames_shorter_than_their_step_leave_gaps(spark):
    df = spark.createDataFrame([(0, at(2)), (1, at(2, 30)), (2, at(2, 31)), (3, None)], "seq long, ts timestamp_ntz")
    found = fo.frame_span(df, fo.Frames(window=timedelta(minutes=30))).select("seq", "first_frame", "last_frame")
    assert sorted(map(tuple, found.collect())) == [(0, 2, 2), (2, 3, 3)]


def test_quantile_cases(spark):
    df = spark.createDataFrame([(10.0,), (20.0,), (30.0,), (40.0,), (0.0,), (-5.0,), (None,)], "cpm double")
    r = stats.positive_quantile(df, "cpm", 0.99, 6.0).collect()[0]
    assert r.n == 4 and r.value == pytest.approx(39.7)
    small = spark.createDataFrame([(1.0,), (2.0,)], "cpm double")
    assert stats.positive_quantile(small, "cpm", 0.99, 6.0).collect()[0].value == 6.0
    assert stats.positive_quantile(small.where("cpm > 5"), "cpm", 0.99, 6.0).collect()[0].value == 6.0



def _interpolated(values, q):
    v = sorted(values)
    pos = q * (len(v) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    return v[lo] if lo == hi else (hi - pos) * v[lo] + (pos - lo) * v[hi]


@pytest.mark.parametrize(("accuracy", "ranked"), [(10_000, 100_000), (20, 30), (2, 5)])
def test_exact_quantile_matches_sorting(spark, monkeypatch, accuracy, ranked):
    """Narrowing agrees with a full sort, also over several passes and when a coarse sketch misses the ranks."""
    rng = random.Random(7)
    for n in (3000, 1, 57):
        # Repeated values: few decimals, like stored readings.
        vals = [float(rng.choice([rng.randint(1, 40), round(rng.random() * 1000, 1)])) for _ in range(n)]
        df = spark.createDataFrame([(v,) for v in vals], "v double")
        for q in (0.99, 0.5, 0.0, 1.0):
            count, found = stats.exact_quantile(df, q, accuracy, ranked)
            assert count == n and found == pytest.approx(_interpolated(vals, q), rel=1e-12, abs=1e-12)


def test_narrowing_takes_several_passes(spark, monkeypatch):
    passes = []
    sketch = F.percentile_approx
    monkeypatch.setattr(stats.F, "percentile_approx", lambda *a: passes.append(1) or sketch(*a))
    df = spark.range(200_000).select(F.col("id").cast("double").alias("v"))
    assert stats.exact_quantile(df, 0.25, accuracy=50, ranked=100) == (200_000, 0.25 * 199_999)
    assert 2 <= len(passes) <= 6


def test_chunked_kernel_sums_equal_one_group(spark, monkeypatch):
    """Splitting a frame's points into chunks and adding them per node changes nothing."""
    rng = random.Random(3)
    box = config.BOX
    rows = []
    for frame, n in ((0, 45), (1, 4)):
        for i in range(n):
            lon = box.lon_min + rng.random() * (box.lon_max - box.lon_min) * 0.2
            lat = box.lat_min + rng.random() * (box.lat_max - box.lat_min) * 0.2
            rows.append(("raw", frame, lon, lat, 1.0 + (i % 2) * 0.6, float(rng.randint(0, 90))))
    rows.append(rows[0])  # a repeated point
    pts = spark.createDataFrame(rows, "mode string, frame int, lon double, lat double, obs_weight double, value double")
    grid, kernel = fo.Grid.over(), fo.Kernel()

    def field():
        out = fo.kernel_field(pts, ["mode", "frame"], grid, kernel).toPandas()
        return out.sort_values(["frame", "ix", "iy"]).reset_index(drop=True)

    whole = field()
    monkeypatch.setattr(fo, "CHUNK_POINTS", 7)
    chunked = field()
    assert len(whole) > 0 and set(whole["frame"]) == {0, 1}
    assert list(chunked[["frame", "ix", "iy"]].itertuples(index=False)) == list(
        whole[["frame", "ix", "iy"]].itertuples(index=False))
    for c in ("z", "support", "min_dist"):
        assert chunked[c].to_numpy() == pytest.approx(whole[c].to_numpy(), rel=1e-9, abs=1e-12)


KERNEL_CASES = [
    ([(0.011, 1.0, 10.0)], 10.0),
    ([(0.012, 1.0, 10.0)], None),
    ([(0.019, 1.0, 10.0)] * 10, None),
    ([(0.0, 1.6, 10.0), (0.008, 1.0, 40.0)], 18.246393),
    ([(0.0, 1.0, 10.0), (0.02, 1.0, 1000.0)], 51.666851),
]


@pytest.mark.parametrize("reach", [None, 8.0])
@pytest.mark.parametrize("points,expected", KERNEL_CASES)
def test_kernel_cases(spark, points, expected, reach):
    # One node at the grid origin; the other nodes lie a degree away.
    grid = fo.Grid(lon_min=-120.0, lat_min=0.0, lon_span=1.0, lat_span=1.0, nx=2, ny=2)
    rows = [("raw", -120.0 + d, 0.0, w, v) for i, (d, w, v) in enumerate(points)]
    df = spark.createDataFrame(rows, "mode string, lon double, lat double, obs_weight double, value double")
    field = fo.kernel_field(df, ["mode"], grid, fo.Kernel().with_reach(reach))
    z = {(r.ix, r.iy): r.z for r in field.collect()}
    if expected is None:
        assert (0, 0) not in z
    else:
        assert z[(0, 0)] == pytest.approx(expected, abs=1e-6)


def test_pieces_match_plain_windows(spark):
    rng = random.Random(7)
    rows = []
    for seq in range(600):
        sid = rng.choice([1, 1, 1, 2, 3])
        ts = T0 + timedelta(seconds=rng.randrange(0, 4 * 3600))
        rows.append((seq, ts, sid, rng.choice([-119.9, -119.8]), 0.1, float(rng.randrange(-5, 50)), None))
    df = spark.createDataFrame(rows, MOBILE)
    w = Window.partitionBy("sensor_id").orderBy("ts", "seq")
    plain = df.select(
        "seq",
        F.sum("cpm").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("s"),
        F.row_number().over(w).alias("r"),
        F.lag("lon").over(w).alias("p"),
    )
    expected = {r.seq: (r.s, r.r, r.p) for r in plain.collect()}
    for piece in (timedelta(minutes=1), timedelta(minutes=10), timedelta(hours=6)):
        s = pieces.running_sum(df, "cpm", "s", piece=piece)
        r = pieces.running_rank(s, "r", piece=piece)
        p = pieces.with_previous(r, ["lon"], piece=piece)
        for row in p.collect():
            es, er, ep = expected[row.seq]
            assert math.isclose(row.s, es, abs_tol=1e-9) and row.r == er
            assert (row._prev.lon if row._prev is not None else None) == ep
            assert row._first == (er == 1)


def test_kernel_sums_leave_a_task_once_per_frame():
    """A task that gets many frames in small batches hands over each frame's nodes once, not once per batch."""
    grid, frames = fo.Grid.over(nx=5, ny=4), 100
    run = fo._separable_sums(grid, fo.Kernel(), ["mode", "frame"])
    points = pd.DataFrame({"mode": "raw", "frame": [f for f in range(frames) for _ in range(3)], "lon": grid.lon_min,
                           "lat": grid.lat_min, "_w": 1.0, "_wv": 2.0})
    found = pd.concat(run(points.iloc[at:at + 7] for at in range(0, len(points), 7)))
    assert len(found) == frames * grid.size
    corner = found[(found["ix"] == 0) & (found["iy"] == 0)]
    assert corner["support"].tolist() == [3.0] * frames and corner["_min_d2"].tolist() == [0.0] * frames


def test_overlapping_frames_sum_each_point_once(spark, monkeypatch):
    """A point in several frames goes through the kernel once, and every frame still counts it."""
    rng, frames, grid = random.Random(5), fo.Frames(), fo.Grid.over(nx=30, ny=20)
    rows = [("raw", at(0) + timedelta(minutes=rng.randrange(-150, 600)), grid.lon_min + 0.1 + rng.random() * 0.02,
             grid.lat_min + 0.1 + rng.random() * 0.02, 1.0, float(rng.randint(0, 90))) for _ in range(300)]
    rows += [("raw", at(3), grid.lon_min + 0.1, grid.lat_min + 0.1, 1.0, 7.0)]  # on the edge of two frames
    pts = spark.createDataFrame(rows, "mode string, ts timestamp_ntz, lon double, lat double, obs_weight double, value double")

    def rows_of(field):
        return field.toPandas().sort_values(["frame", "ix", "iy"]).reset_index(drop=True)

    expected = rows_of(fo.kernel_field(fo.assign_frames(pts, frames), ["mode", "frame"], grid, fo.Kernel()))
    summed, part_sums = [], fo._part_sums
    monkeypatch.setattr(fo, "_part_sums", lambda points, *a: summed.append(points.count()) or part_sums(points, *a))
    found = rows_of(fo.kernel_field(pts, ["mode"], grid, fo.Kernel(), frames=frames))
    pd.testing.assert_frame_equal(found, expected, rtol=1e-9, atol=1e-12)
    assert len(found) > 100 and summed[0] <= len(rows)


def test_peak_runs_the_kernel_once(spark):
    """The scale and the clipped peaks come from stored peaks, not from two runs of the field."""
    points = spark.createDataFrame([("excess", at(1), -119.9, 0.1, 1.0, 50.0)],
                                   "mode string, ts timestamp_ntz, lon double, lat double, obs_weight double, value double")
    peak = fields.field_peak(spark, points)
    assert peak.inputFiles() and all("field-peaks" in path for path in peak.inputFiles())
    assert [r.z for r in peak.collect()] == pytest.approx([50.0] * peak.count())


def test_points_count_only_at_nodes_within_reach():
    """With a reach, a far node gets nothing from a point, not even what the kernel leaves there."""
    grid, reach = fo.Grid.over(), 2.0
    kernel = fo.Kernel().with_reach(reach)
    point = pd.DataFrame({"frame": [0], "lon": [grid.lon_min + 0.1], "lat": [grid.lat_min + 0.1], "_w": [1.0], "_wv": [5.0]})
    found = pd.concat(fo._separable_sums(grid, kernel, ["frame"])(iter([point])))
    d2 = ((grid.lon_min + found["ix"] * grid.lon_span / (grid.nx - 1) - point["lon"][0]) ** 2
          + (grid.lat_min + found["iy"] * grid.lat_span / (grid.ny - 1) - point["lat"][0]) ** 2)
    assert ((found["support"] > 0) == (d2 <= kernel.reach ** 2)).all() and (found["support"] > 0).sum() > 50


def test_neighbour_pairs_of_one_position_stand_together(spark, tmp_path):
    places = [(-119.9, 0.1), (-119.8, 0.05), (-119.85, 0.12)]
    mobile(spark, [(i, at(11, i, day=8), 1 + i, 20, *places[i % 3]) for i in range(30)]).write.parquet(f"{tmp_path}/mobile_readings.parquet")
    seqs = [r.seq for r in field_jobs.grid_neighbours(spark, str(tmp_path)).select("seq").collect()]
    runs = [seq % 3 for seq, _ in groupby(seqs)]
    assert len(runs) == 30 and len(list(groupby(runs))) == 3
