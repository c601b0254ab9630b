"""Series jobs over stored tables: each takes ``(spark, root)`` and returns its result table.

``root`` is a folder holding ``<table>.parquet`` for ``mobile_readings``, ``static_readings``,
``sensor_sites``, ``landmarks`` and ``sensor_groups``. Parameters are the study defaults in
``sensorfield.config``; the operators underneath take them as arguments. The whole analyses store
their table in a new folder below the session's shared folder and return the stored copy.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sensorfield import config
from sensorfield.operators import baselines as bl
from sensorfield.operators import series as ser
from sensorfield.operators import stats, tracks
from sensorfield.operators.joins import attach_location as join_location
from sensorfield.plans import analyses, calibration, comparisons, episodes, summaries
from sensorfield.session import cut_lineage
from sensorfield.sources import tables as tb

# End of the trailing window shown by the time-slice view.
SLICE_END = datetime(2020, 4, 8, 12, 0, 0)


def time_bin(spark: SparkSession, root: str) -> DataFrame:
    """Each clean static reading with the start of its epoch-aligned hour."""
    static = tb.static_readings(spark, root)
    return ser.with_bin_start(static, config.BAND_BIN).select("seq", "sensor_id", "ts", "bin_start")


def thin_minmax(spark: SparkSession, root: str) -> DataFrame:
    """Mobile rows kept by 30-second min/max thinning."""
    return ser.thin_minmax(tb.mobile_readings(spark, root), config.MOBILE_TIMELINE_BIN).select(
        "seq", "sensor_id", "ts", "lon", "lat", "cpm", "user_id")


def sensor_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Per mobile sensor: rows before the cutoff and their mean reading."""
    return bl.sensor_baseline(tb.mobile_readings(spark, root), config.MOBILE_CUTOFF)


def pooled_baseline(spark: SparkSession, root: str) -> DataFrame:
    """One background level shared by all mobile sensors."""
    return bl.pooled_baseline(tb.mobile_readings(spark, root), config.MOBILE_CUTOFF)


def confidence_band(spark: SparkSession, root: str) -> DataFrame:
    """Hourly count, mean, deviation, standard error and 95 % band per static sensor."""
    return stats.confidence_band(tb.static_readings(spark, root), config.BAND_BIN, config.BAND_Z)


def attach_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Each clean mobile reading with its sensor's baseline (constant fallback)."""
    mobile = tb.mobile_readings(spark, root)
    rows = mobile.select("seq", "sensor_id", "ts", "cpm")
    return bl.with_mobile_baseline(rows, mobile).select("seq", "sensor_id", "ts", "cpm", "baseline")


def cusum_per_sensor(spark: SparkSession, root: str) -> DataFrame:
    """Running drift of each mobile reading from its own sensor's baseline."""
    return bl.cusum_per_sensor(tb.mobile_readings(spark, root))


def cusum_pooled(spark: SparkSession, root: str) -> DataFrame:
    """Running drift per static sensor from one pooled baseline."""
    return bl.cusum_pooled(tb.static_readings(spark, root), config.STATIC_CUTOFF)


def thin_trajectory(spark: SparkSession, root: str) -> DataFrame:
    """Each mobile unit's position-change rows."""
    mobile = tb.mobile_readings(spark, root).select("seq", "sensor_id", "ts", "lon", "lat")
    return tracks.thin_trajectory(mobile).select("seq", "sensor_id", "ts", "lon", "lat")


def log_safe(spark: SparkSession, root: str) -> DataFrame:
    """Static readings with a log-axis-safe copy of the reading."""
    static = tb.static_readings(spark, root)
    return ser.with_log_safe(static).select("seq", "sensor_id", "ts", "cpm", "cpm_log")


def filter_id_range(spark: SparkSession, root: str) -> DataFrame:
    """All stored mobile rows whose id lies in the fleet's range."""
    return ser.filter_id_range(tb.read_table(spark, root, "mobile_readings").select(*tb.MOBILE_COLUMNS))


def filter_bbox(spark: SparkSession, root: str) -> DataFrame:
    """All stored mobile rows whose position lies in the valid box."""
    return ser.filter_bbox(tb.read_table(spark, root, "mobile_readings").select(*tb.MOBILE_COLUMNS))


def time_slice(spark: SparkSession, root: str) -> DataFrame:
    """Clean mobile rows of the two hours up to 2020-04-08 12:00."""
    rows = ser.time_slice(tb.mobile_readings(spark, root), SLICE_END, config.FRAME_WINDOW)
    return rows.select("seq", "sensor_id", "ts", "lon", "lat", "cpm")


def despike(spark: SparkSession, root: str) -> DataFrame:
    """Clean mobile readings below the spike cap."""
    return ser.despike(tb.mobile_readings(spark, root)).select("seq", "sensor_id", "ts", "cpm")


def hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Clean mobile readings at or above the hotspot threshold."""
    return ser.hotspots(tb.mobile_readings(spark, root)).select(
        "seq", "sensor_id", "ts", "lon", "lat", "cpm")


def hotspot_severity(spark: SparkSession, root: str) -> DataFrame:
    """Hotspot readings with their severity score."""
    hot = ser.hotspots(tb.mobile_readings(spark, root))
    return ser.with_severity(hot).select("seq", "sensor_id", "ts", "lon", "lat", "cpm", "severity")


def order_series(spark: SparkSession, root: str) -> DataFrame:
    """Each clean mobile reading's position within its sensor's time order."""
    mobile = tb.mobile_readings(spark, root).select("seq", "sensor_id", "ts")
    return tracks.order_series(mobile).select("seq", "sensor_id", "ts", "position")


def select_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Clean mobile readings repeated once per watch group holding their sensor."""
    mobile = tb.mobile_readings(spark, root).select("seq", "sensor_id", "ts", "cpm")
    return ser.select_cohorts(mobile, tb.sensor_groups(spark, root)).select(
        "group_name", "member", "seq", "sensor_id", "ts", "cpm")


def tag_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Clean static readings tagged with the night holding them."""
    static = tb.static_readings(spark, root)
    return ser.tag_intervals(static).select("seq", "sensor_id", "ts", "interval_id", "night")


def sensor_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each mobile sensor's first user handle and display label."""
    return tracks.sensor_labels(tb.mobile_readings(spark, root))


def static_timeline(spark: SparkSession, root: str) -> DataFrame:
    found = analyses.static_timeline(tb.static_readings(spark, root))
    return cut_lineage(found, spark, "static-timeline")


def mobile_timeline(spark: SparkSession, root: str) -> DataFrame:
    found = analyses.mobile_timeline(tb.mobile_readings(spark, root))
    return cut_lineage(found, spark, "mobile-timeline")


def mobile_drift(spark: SparkSession, root: str) -> DataFrame:
    found = analyses.mobile_drift(tb.mobile_readings(spark, root))
    return cut_lineage(found, spark, "mobile-drift")


def cohort_timelines(spark: SparkSession, root: str) -> DataFrame:
    found = analyses.cohort_timelines(tb.mobile_readings(spark, root), tb.sensor_groups(spark, root))
    return cut_lineage(found, spark, "cohort-timelines")


def drift_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Daily totals and closing drift of each mobile sensor, to draw or resume drift without its rows."""
    return cut_lineage(analyses.drift_pieces(tb.mobile_readings(spark, root)), spark, "drift-pieces")


def static_drift(spark: SparkSession, root: str) -> DataFrame:
    found = analyses.static_drift(tb.static_readings(spark, root))
    return cut_lineage(found, spark, "static-drift")


def static_bands(spark: SparkSession, root: str) -> DataFrame:
    found = analyses.static_bands(tb.static_readings(spark, root))
    return cut_lineage(found, spark, "static-bands")


def map_features(spark: SparkSession, root: str) -> DataFrame:
    found = analyses.map_features(
        tb.mobile_readings(spark, root), tb.sensor_sites(spark, root), tb.landmarks(spark, root))
    return cut_lineage(found, spark, "map-features")


def hotspot_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Each mobile unit's consecutive hotspot readings joined into episodes."""
    return cut_lineage(episodes.hotspot_episodes(tb.mobile_readings(spark, root)), spark, "hotspot-episodes")


def drift_alarms(spark: SparkSession, root: str) -> DataFrame:
    """When mobile units' readings stayed above their own background, and since when."""
    return cut_lineage(episodes.drift_alarms(tb.mobile_readings(spark, root)), spark, "drift-alarms")


def sensor_outages(spark: SparkSession, root: str) -> DataFrame:
    """When each static and mobile sensor fell silent during the study period."""
    found = episodes.sensor_outages(tb.static_readings(spark, root), tb.mobile_readings(spark, root))
    return cut_lineage(found, spark, "sensor-outages")


def unit_excess(spark: SparkSession, root: str) -> DataFrame:
    """How much each mobile unit reads above others at the same place and hour."""
    return cut_lineage(comparisons.unit_excess(tb.mobile_readings(spark, root)), spark, "unit-excess")


def static_mobile_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Fixed counters compared, hour by hour, with the mobile units passing near them."""
    found = comparisons.static_mobile_agreement(
        tb.static_readings(spark, root), tb.mobile_readings(spark, root), tb.sensor_sites(spark, root))
    return cut_lineage(found, spark, "static-mobile-agreement")


def counter_offsets(spark: SparkSession, root: str) -> DataFrame:
    """How much each fixed and mobile counter reads above the others it met."""
    found = calibration.counter_offsets(
        tb.static_readings(spark, root), tb.mobile_readings(spark, root), tb.sensor_sites(spark, root))
    return cut_lineage(found, spark, "counter-offsets")


def personal_exposure(spark: SparkSession, root: str) -> DataFrame:
    """The radiation each person met over all the mobile units they carried."""
    return cut_lineage(summaries.personal_exposure(tb.mobile_readings(spark, root)), spark, "personal-exposure")


def map_tiles(spark: SparkSession, root: str) -> DataFrame:
    """All mobile readings as map tiles for every zoom level and day."""
    return cut_lineage(summaries.map_tiles(tb.mobile_readings(spark, root)), spark, "map-tiles")


def trajectory_paths(spark: SparkSession, root: str) -> DataFrame:
    """One time-ordered vertex list per mobile sensor."""
    mobile = tb.mobile_readings(spark, root).select("seq", "sensor_id", "ts", "lon", "lat")
    return tracks.trajectory_paths(tracks.thin_trajectory(mobile))


def trajectory_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Each mobile sensor's path as one vertex list per ten minutes, for paths too long for one row."""
    mobile = tb.mobile_readings(spark, root).select("seq", "sensor_id", "ts", "lon", "lat")
    return tracks.trajectory_pieces(tracks.thin_trajectory(mobile))


def attach_location(spark: SparkSession, root: str) -> DataFrame:
    """Clean static readings with each clean site of their counter."""
    static = tb.static_readings(spark, root)
    return join_location(static, tb.sensor_sites(spark, root)).select(
        "seq", "sensor_id", "ts", "cpm", "lon", "lat")


def padded_extent(spark: SparkSession, root: str) -> DataFrame:
    """Bounding box of the landmarks, padded on every side."""
    return tracks.padded_extent(tb.landmarks(spark, root), config.LANDMARK_PAD)


def positive_quantile(spark: SparkSession, root: str) -> DataFrame:
    """High quantile of the positive, finite readings of all stored mobile rows."""
    raw = tb.read_table(spark, root, "mobile_readings")
    return stats.positive_quantile(raw, "cpm", config.SERIES_QUANTILE, config.SCALE_FLOOR["excess"])

