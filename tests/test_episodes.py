"""Episodes, alarms, comparisons and areas against plain loops and hand-worked cases."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from statistics import mean, stdev

import pytest
from pyspark.sql import functions as F

from sensorfield.operators.field import Grid
from sensorfield.plans import comparisons, episodes, field_jobs, regions, series_jobs, summaries
from sensorfield.sources import tables as tb
from tests.test_cases import at, mobile


def test_episode_ends_at_a_lower_reading_and_spans_time_pieces(spark):
    cpms = [20, 1000, 3000, 999, 5000]
    found = episodes.hotspot_episodes(mobile(spark, [(i, at(1, i), 1, c) for i, c in enumerate(cpms)]))
    assert sorted((r.first_seq, r.n, r.peak_cpm) for r in found.collect()) == [(1, 2, 3000.0), (4, 1, 5000.0)]
    # Rows 12 minutes apart lie in different pieces, most of which hold no lower reading.
    long = mobile(spark, [(i, at(1) + timedelta(minutes=12 * i), 1, 10 if i in (0, 9) else 2000 + i % 4) for i in range(12)])
    rows = sorted(episodes.hotspot_episodes(long).collect())
    assert [(r.first_seq, r.n, r.peak_seq, r.end_ts) for r in rows] == [(1, 8, 3, at(2, 36)), (10, 2, 11, at(3, 12))]


def alarms(rows):
    """One loop over each sensor's readings."""
    level, onset, run, out = {}, {}, {}, []
    for r in sorted(rows, key=lambda r: (r.sensor_id, r.ts, r.seq)):
        s = r.sensor_id
        before = level.get(s, 0.0)
        level[s] = max(0.0, before + min(r.cpm, 100.0) - r.baseline - 4.5)
        if round(before, 6) == 0:
            onset[s] = r.ts
        if round(level[s], 6) >= 1000:
            if s not in run:
                run[s] = [s, r.seq, onset[s], r.ts, r.ts, 0, 0.0]
                out.append(run[s])
            run[s][4:] = [r.ts, run[s][5] + 1, max(run[s][6], level[s])]
        else:
            run.pop(s, None)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_drift_alarms_match_a_loop(spark, data_root, folder):
    root = str(data_root / folder)
    found = sorted(map(tuple, series_jobs.drift_alarms(spark, root).collect()))
    expected = sorted(map(tuple, alarms(series_jobs.mobile_drift(spark, root).collect())))
    assert len(found) == len(expected) > 0
    for a, b in zip(found, expected):
        assert a[:6] == b[:6] and a[6] == pytest.approx(b[6], abs=1e-6)


def test_drift_alarm_starts_with_the_fifteenth_high_reading(spark):
    early = [(0, datetime(2020, 4, 6, 1), 1, 25.5)]
    high = [(i, at(7) + timedelta(minutes=5 * i), 1, 100) for i in range(1, 21)]
    low = [(i, at(7) + timedelta(minutes=5 * i), 1, 0) for i in range(21, 90)]
    again = [(i, at(7) + timedelta(minutes=5 * i), 1, 9000) for i in range(90, 105)]
    rows = sorted(episodes.drift_alarms(mobile(spark, early + high + low + again)).collect(), key=lambda r: r.first_seq)
    assert [(r.first_seq, r.n) for r in rows] == [(15, 19), (104, 1)]
    assert rows[0].onset_ts == at(7, 5) and rows[0].peak == 1400.0


def test_sensors_heard_only_outside_the_period_are_silent_throughout(spark):
    static = spark.createDataFrame([(0, datetime(2020, 4, 5, 23), 7, 1.0), (1, at(3, 30), 8, 1.0)], "seq long, ts timestamp_ntz, sensor_id long, cpm double")
    busy = mobile(spark, [(i, at(0) + timedelta(hours=i), 7, 20) for i in range(120)] + [(200, datetime(2020, 4, 11), 9, 20)])
    rows = sorted((r.source, r.sensor_id, r.silent_from, r.silent_to, r.hours) for r in episodes.sensor_outages(static, busy).collect())
    end = datetime(2020, 4, 11)
    assert rows == [("mobile", 9, at(0), end, 120), ("static", 7, at(0), end, 120), ("static", 8, at(0), at(3), 3), ("static", 8, at(4), end, 116)]


def test_unit_excess_leaves_the_unit_out(spark):
    rows = mobile(spark, [(0, at(1), 1, 40), (1, at(1, 5), 1, 60), (2, at(1), 2, 20), (3, at(1, 59), 3, 30), (4, at(2), 3, 900)])
    assert {r.sensor_id: (r.meetings, r.readings, r.excess) for r in comparisons.unit_excess(rows).collect()} == {
        1: (1, 2, 25.0), 2: (1, 1, -20.0), 3: (1, 1, -5.0)}


def test_near_readings_match_a_loop(spark):
    rng = random.Random(5)
    place = lambda: (round(rng.uniform(-119.95, -119.8), 3), round(rng.uniform(0.05, 0.15), 3))
    counters = [(i, at(h), *place()) for i in range(12) for h in (1, 2)]
    parked = [place() for _ in range(60)]
    rows = [(i, at(rng.choice((1, 2)), rng.randrange(60)), rng.randrange(1, 9), rng.randrange(90), *rng.choice(parked)) for i in range(300)]
    table = spark.createDataFrame(counters, "sensor_id long, bin_start timestamp_ntz, lon double, lat double")
    found = comparisons.near_counters(mobile(spark, rows), table, 0.018).collect()
    expected = {}
    for c in counters:
        near = [r for r in rows if r[1].hour == c[1].hour and (r[4] - c[2]) ** 2 + (r[5] - c[3]) ** 2 <= 0.000324]
        if near:
            cpms = [r[3] for r in near]
            expected[c] = (len(near), len({r[2] for r in near}), mean(cpms), stdev(cpms) if len(near) > 1 else 0)
    assert len(found) == len(expected) > 5
    for r in found:
        assert tuple(r)[4:] == pytest.approx(expected[tuple(r)[:4]])


def test_exposure_of_one_person_under_several_spellings(spark):
    # Made-up user handles for the test.
    rows = mobile(spark, [(0, at(1), 1, 10, -119.9, 0.1, " Zoë "), (1, at(1, 9), 2, 30, -119.9, 0.1, "ZOË"),
                          (2, at(2), 1, 50, -119.9, 0.1, "zoë\t"), (3, at(2), 1, 50, -119.9, 0.1, " N/A ")])
    assert [tuple(r) for r in summaries.personal_exposure(rows).collect()] == [("zoë", 2, 2, 4200.0, at(2), 3000.0)]


def flood(nodes):
    """Regions as sets of (frame, ix, iy), by repeated search through all nodes."""
    left, out = set(nodes), []
    while left:
        region, edge = set(), {min(left)}
        while edge:
            region |= edge
            edge = {(f, x, y) for f, x, y in left - region if any(
                (f, x + a, y + b) in edge for a, b in ((0, 1), (1, 0), (0, -1), (-1, 0)))}
        left -= region
        out.append(region)
    return out


def test_areas_match_a_flood_fill(spark):
    rng = random.Random(5)
    grid = Grid.over()
    nodes = {(f, rng.randrange(12), rng.randrange(12)) for f in range(6) for _ in range(45)} | {(9, 5, 5), (9, 5, 6), (9, 6, 7)}
    field = spark.createDataFrame([(*n, 0.0, 0.0, 100.0 - 4e-7) for n in nodes] + [(0, 50, 50, 0.0, 0.0, 99.9)],
                                  "frame int, ix int, iy int, lon double, lat double, z double")
    regions_found = flood(nodes)
    area = {min(r): min(r) for r in regions_found}
    while True:  # the smallest first region spreads along shared nodes until nothing changes
        new = dict(area)
        for a in regions_found:
            for b in regions_found:
                if {(f + 1, x, y) for f, x, y in a} & b:
                    new[min(a)] = new[min(b)] = min(new[min(a)], new[min(b)])
        if new == area:
            break
        area = new
    rows = regions.field_regions(regions.hot_nodes(field)).collect()
    frame = lambda ts: int((ts - at(0)).total_seconds() // 3600)
    found = {(frame(r.frame_ts), r.ix, r.iy): (r.nodes, (frame(r.area_ts), r.area_ix, r.area_iy)) for r in rows}
    assert found == {min(r): (len(r), area[min(r)]) for r in regions_found}
    assert grid.size == 15400


def test_visitors_match_the_regions_nodes(spark, sf001):
    nodes = regions.hot_nodes(field_jobs.fields.field_frames(field_jobs._points(spark, sf001), ["excess"])).collect()
    named = {(n.frame, n.ix, n.iy): n.area for n in nodes}
    seen = {}
    for r in tb.mobile_readings(spark, sf001).collect():
        frame = -((at(0) - r.ts) // timedelta(hours=1))
        ix, iy = int((r.lon + 120.0094) * 139 / 0.3146 + 0.5), int((r.lat + 0.00853) * 109 / 0.24152 + 0.5)
        if (frame, ix, iy) in named:
            seen.setdefault((named[frame, ix, iy], r.sensor_id), []).append((r.ts, r.cpm))
    number = lambda r: (int((r.area_ts - at(0)).total_seconds() // 3600) * 140 + r.area_ix) * 110 + r.area_iy
    found = {(number(r), r.sensor_id): (r.first_ts, r.last_ts, r.readings, r.peak_cpm) for r in field_jobs.area_visitors(spark, sf001).collect()}
    assert found == {k: (min(v)[0], max(v)[0], len(v), max(c for _, c in v)) for k, v in seen.items()}


def test_places_match_a_search_through_all_nodes(spark):
    grid, radius = Grid(0.0, 0.0, 9.0, 6.0, 10, 7), 2.0
    rng = random.Random(3)
    seen = [(f, ix, iy) for f in range(120) for ix in range(10) for iy in range(7) if rng.random() < 0.5 + 0.5 * (ix > 6)]
    blind = {(ix, iy): 120 for ix in range(10) for iy in range(7)}
    for _, ix, iy in seen:
        blind[ix, iy] -= 1
    expected = []
    while any(blind.values()):
        served = {(x, y): [n for n in blind if (n[0] - x) ** 2 + (n[1] - y) ** 2 <= radius ** 2] for x, y in blind}
        place = min(blind, key=lambda p: (-sum(blind[n] for n in served[p]), p))
        gain = sum(blind[n] for n in served[place])
        blind.update(dict.fromkeys(served[place], 0))
        expected.append((len(expected) + 1, *place, gain, sum(blind.values())))
    field = spark.createDataFrame(seen, "frame int, ix int, iy int")
    rows = regions.counter_placement(field, grid=grid, radius=radius).orderBy("rank").collect()
    assert [(r.rank, r.ix, r.iy, r.gain, r.remaining) for r in rows] == expected
    full = spark.range(120).select(F.explode(F.sequence(F.lit(0), F.lit(69))).alias("n")).selectExpr("CAST(n % 10 AS INT) ix", "CAST(n div 10 AS INT) iy")
    assert regions.counter_placement(full, grid=grid, radius=radius).count() == 0
