"""Field jobs over stored tables: each takes ``(spark, root)`` and returns its result table.

The point table, the field series, the peak and the end state are stored in a new folder below the
session's shared folder, and the stored copy is returned.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorfield import config
from sensorfield.operators import field as fo
from sensorfield.operators import series as ser
from sensorfield.plans import fields, regions
from sensorfield.session import cut_lineage
from sensorfield.sources import tables as tb

# The single trailing window of the one-window views, and the snapshot time and scale.
WINDOW_END = datetime(2020, 4, 8, 12, 0, 0)
SNAPSHOT_END = datetime(2020, 4, 9, 12, 0, 0)
SNAPSHOT_ZMAX = 50.0


def _points(spark: SparkSession, root: str) -> DataFrame:
    return fields.observation_points(
        tb.mobile_readings(spark, root), tb.static_readings(spark, root), tb.sensor_sites(spark, root))


def observation_value(spark: SparkSession, root: str) -> DataFrame:
    return fields.observation_value(tb.mobile_readings(spark, root))


def observation_points(spark: SparkSession, root: str) -> DataFrame:
    return cut_lineage(_points(spark, root), spark, "observation-points")


def assign_frames(spark: SparkSession, root: str) -> DataFrame:
    """Each clean mobile reading once per hourly frame whose trailing window holds it."""
    frames = fo.Frames()
    rows = fo.assign_frames(tb.mobile_readings(spark, root).select("seq", "ts"), frames)
    return rows.select("seq", frames.frame_ts(F.col("frame")).alias("frame_ts"))


def grid_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Readings of one two-hour window paired with the grid nodes within eight kernel widths.

    Readings of one position have the same distances. They are dealt out in the order of their positions, so
    these stand side by side in the stored pairs, where they compress well, and all tasks get equally many.
    """
    rows = ser.time_slice(tb.mobile_readings(spark, root), WINDOW_END, config.FRAME_WINDOW).select("seq", "lon", "lat")
    place = ("lon", "lat", "seq")
    dealt = rows.repartitionByRange(spark.sparkContext.defaultParallelism * 4, *place).sortWithinPartitions(*place)
    pairs = fo.neighbours(dealt, fo.Grid.over(), config.BOUNDED_REACH_SIGMAS * config.SIGMA)
    return pairs.select("seq", "ix", "iy", "d2")


def gaussian_field(spark: SparkSession, root: str) -> DataFrame:
    """Kernel field of raw mobile readings over one two-hour window."""
    pts = fields.mobile_window_points(tb.mobile_readings(spark, root), WINDOW_END, config.FRAME_WINDOW)
    field = fo.kernel_field(pts, ["mode"], fo.Grid.over(), fo.Kernel())
    return field.select("ix", "iy", "lon", "lat", "z", "support", "min_dist")


def field_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return fields.field_snapshot(_points(spark, root), SNAPSHOT_END, config.FRAME_WINDOW, "excess",
                                 SNAPSHOT_ZMAX)


def field_series(spark: SparkSession, root: str) -> DataFrame:
    return cut_lineage(fields.field_series(spark, _points(spark, root)), spark, "field-series")


def field_bounded(spark: SparkSession, root: str) -> DataFrame:
    """The field series with each point reaching only nodes within eight kernel widths."""
    kernel = fo.Kernel().with_reach(config.BOUNDED_REACH_SIGMAS)
    return fields.field_series(spark, _points(spark, root), kernel=kernel)


def field_peak(spark: SparkSession, root: str) -> DataFrame:
    return cut_lineage(fields.field_peak(spark, _points(spark, root)), spark, "field-peak")


def field_end_state(spark: SparkSession, root: str) -> DataFrame:
    return cut_lineage(fields.field_end_state(spark, _points(spark, root)), spark, "field-end-state")


def field_max(spark: SparkSession, root: str) -> DataFrame:
    return fields.field_max(_points(spark, root))


def field_scale(spark: SparkSession, root: str) -> DataFrame:
    return fields.field_scales(spark, _points(spark, root))


def field_scale_approx(spark: SparkSession, root: str) -> DataFrame:
    return fields.field_scales(spark, _points(spark, root), exact=False)


def field_series_dense(spark: SparkSession, root: str) -> DataFrame:
    return fields.field_series_dense(spark, _points(spark, root))


def _hot_nodes(spark: SparkSession, root: str) -> DataFrame:
    return regions.hot_nodes(fields.field_frames(_points(spark, root), ["excess"]))


def field_regions(spark: SparkSession, root: str) -> DataFrame:
    """The contaminated areas of the map in every hour, followed from hour to hour."""
    return cut_lineage(regions.field_regions(_hot_nodes(spark, root)), spark, "field-regions")


def area_visitors(spark: SparkSession, root: str) -> DataFrame:
    """The mobile units that went through each contaminated area, and when."""
    found = regions.area_visitors(tb.mobile_readings(spark, root), _hot_nodes(spark, root))
    return cut_lineage(found, spark, "area-visitors")


def counter_placement(spark: SparkSession, root: str) -> DataFrame:
    """Places for new fixed counters, most useful first, until no part of the map lacks an estimate."""
    found = regions.counter_placement(fields.field_frames(_points(spark, root), ["raw"]))
    return cut_lineage(found, spark, "counter-placement")
