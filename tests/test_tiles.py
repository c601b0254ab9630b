"""Map tiles: each zoom is summed from the next one."""

from __future__ import annotations

from datetime import datetime

from sensorfield.plans.summaries import map_tiles


def test_no_row_is_repeated_for_every_zoom(spark):
    rows = [(1, datetime(2020, 4, 6, 1), 5, -119.9, 0.1, 10.0), (2, datetime(2020, 4, 6, 2), 5, -119.7, 0.2, 2000.0),
            (3, datetime(2020, 4, 6, 3), 6, -119.7, 0.2, 30.0)]
    mobile = spark.createDataFrame(rows, "seq long, ts timestamp_ntz, sensor_id long, lon double, lat double, cpm double")
    tiles = map_tiles(mobile, zooms=2)
    assert "explode" not in tiles._jdf.queryExecution().toString().lower()
    found = {(r.zoom, r.x, r.y): (r.n, r.units, r.hot, r.peak_seq) for r in tiles.collect()}
    assert found == {(0, 0, 0): (3, 2, 1, 2), (1, 0, 0): (1, 1, 0, 1), (1, 1, 1): (2, 2, 1, 2),
                     (2, 1, 1): (1, 1, 0, 1), (2, 3, 3): (2, 2, 1, 2)}
