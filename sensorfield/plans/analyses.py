"""Whole series analyses over clean reading tables.

Each function takes clean DataFrames (see ``sources.tables``) and returns the table behind one
view of the study: static and mobile timelines, drift, bands, cohorts and the map features.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorfield import config
from sensorfield.operators import baselines as bl
from sensorfield.operators import series as ser
from sensorfield.operators import tracks
from sensorfield.operators.joins import broadcast_when_small
from sensorfield.operators.stats import confidence_band


def static_timeline(static: DataFrame, width: timedelta = config.STATIC_TIMELINE_BIN,
                    roster: Sequence[int] = config.STATIC_ROSTER) -> DataFrame:
    """Spike-preserving, log-safe timelines of the roster counters: ``seq, sensor_id, ts, cpm,
    cpm_log``. Not despiked; times outside the study period stay."""
    rows = ser.select_roster(static, roster)
    thinned = ser.thin_minmax(rows, width)
    return ser.with_log_safe(thinned).select("seq", "sensor_id", "ts", "cpm", "cpm_log")


def mobile_timeline(mobile: DataFrame, width: timedelta = config.MOBILE_TIMELINE_BIN,
                    cap: float = config.DESPIKE_CAP, thinned: DataFrame | None = None) -> DataFrame:
    """Thinned mobile timelines with spikes removed after thinning: ``seq, sensor_id, ts, cpm``.

    A bin whose maximum is a spike loses that row; its runner-up does not replace it. Pass ``thinned``
    to reuse readings that are stored thinned to ``width``.
    """
    columns = ("seq", "sensor_id", "ts", "cpm")
    if thinned is None:
        thinned = ser.thin_minmax(mobile.select(*columns), width)
    return ser.despike(thinned.select(*columns), cap)


def mobile_drift(mobile: DataFrame, width: timedelta = config.MOBILE_DRIFT_BIN,
                 cutoff: datetime = config.MOBILE_CUTOFF,
                 fallback: float = config.MOBILE_FALLBACK) -> DataFrame:
    """Cumulative drift of thinned mobile readings from each sensor's early level.

    Baselines come from the unthinned rows; the running sum runs over the thinned rows.
    """
    thinned = ser.thin_minmax(mobile.select("seq", "sensor_id", "ts", "cpm"), width)
    with_base = bl.with_mobile_baseline(thinned, mobile, cutoff, fallback)
    return bl.cusum(with_base).select("seq", "sensor_id", "ts", "cpm", "baseline", "cusum")


def drift_pieces(mobile: DataFrame, width: timedelta = config.MOBILE_DRIFT_BIN,
                 cutoff: datetime = config.MOBILE_CUTOFF,
                 fallback: float = config.MOBILE_FALLBACK) -> DataFrame:
    """Per sensor and day the totals of ``mobile_drift``: ``sensor_id, day, n, cpm_sum, baseline,
    last_ts, last_seq, cusum``, the drift at the day's last thinned row.

    Rows are summed per day before the running sum, whose window holds one row per day.
    """
    thinned = ser.thin_minmax(mobile.select("seq", "sensor_id", "ts", "cpm"), width)
    rows = bl.with_mobile_baseline(thinned, mobile, cutoff, fallback)
    days = rows.groupBy("sensor_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("cpm").alias("cpm_sum"), F.first("baseline").alias("baseline"),
        F.max(F.struct("ts", "seq")).alias("_last"), F.sum(F.col("cpm") - F.col("baseline")).alias("_drift"))
    so_far = Window.partitionBy("sensor_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select(
        "sensor_id", "day", "n", "cpm_sum", "baseline", F.col("_last.ts").alias("last_ts"),
        F.col("_last.seq").alias("last_seq"), F.sum("_drift").over(so_far).alias("cusum"))


def cohort_timelines(mobile: DataFrame, groups: DataFrame,
                     width: timedelta = config.MOBILE_TIMELINE_BIN) -> DataFrame:
    """Thinned, log-safe timelines of each watch group's members, one copy per group:
    ``group_name, member, seq, sensor_id, ts, cpm, cpm_log``. Not despiked."""
    members = mobile.select("seq", "sensor_id", "ts", "cpm").join(
        broadcast_when_small(groups.select("sensor_id").distinct()), "sensor_id", "left_semi")
    thinned = ser.thin_minmax(members, width)
    per_group = ser.select_cohorts(thinned, groups)
    return ser.with_log_safe(per_group).select(
        "group_name", "member", "seq", "sensor_id", "ts", "cpm", "cpm_log")


def static_drift(static: DataFrame, cutoff: datetime = config.STATIC_CUTOFF,
                 roster: Sequence[int] = config.STATIC_ROSTER) -> DataFrame:
    """Drift of each roster counter from one level pooled over all counters' early rows.

    The pooled level uses every counter, on the roster or not; the rows are not thinned.
    """
    pooled = F.broadcast(bl.early_pooled_mean(static, cutoff))
    rows = ser.select_roster(static, roster).select("seq", "sensor_id", "ts", "cpm").crossJoin(pooled)
    return bl.cusum(rows).select("seq", "sensor_id", "ts", "cpm", "baseline", "cusum")


def static_bands(static: DataFrame, width: timedelta = config.BAND_BIN,
                 roster: Sequence[int] = config.STATIC_ROSTER) -> DataFrame:
    """Hourly mean and 95 % confidence band of each roster counter, from unthinned rows."""
    return confidence_band(ser.select_roster(static, roster), width)


MAP_COLUMNS = ("layer", "sensor_id", "seq", "ts", "lon", "lat", "cpm", "severity", "label", "kind")


def map_features(mobile: DataFrame, sites: DataFrame, landmarks: DataFrame,
                 width: timedelta = config.MOBILE_TIMELINE_BIN,
                 threshold: float = config.HOTSPOT_THRESHOLD, thinned: DataFrame | None = None) -> DataFrame:
    """One map feature table with a ``layer`` tag (pass ``thinned`` to reuse readings thinned to ``width``):

    - ``trajectory``: each sensor's position-change rows, labelled with the sensor's label;
    - ``hotspot``: thinned rows at or above ``threshold``, scored by severity and labelled;
    - ``site``: each clean counter site, labelled by its id;
    - ``poi``: each landmark with its label and kind.
    """
    labels = tracks.sensor_labels(mobile).select("sensor_id", "label")
    trajectory = (
        tracks.thin_trajectory(mobile.select("seq", "sensor_id", "ts", "lon", "lat", "cpm"))
        .join(labels, "sensor_id")
        .withColumn("layer", F.lit("trajectory"))
    )
    if thinned is None:
        thinned = ser.thin_minmax(mobile.drop("user_id"), width)
    hot = ser.hotspots(thinned, threshold)
    hot = ser.with_severity(hot).join(labels, "sensor_id").withColumn("layer", F.lit("hotspot"))
    site = sites.select(
        F.lit("site").alias("layer"), "sensor_id", "lon", "lat",
        F.col("sensor_id").cast("string").alias("label"))
    poi = landmarks.select(F.lit("poi").alias("layer"), "lon", "lat", "label", "kind")
    parts = [trajectory, hot, site, poi]
    out = parts[0].unionByName(parts[1], allowMissingColumns=True)
    for p in parts[2:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out.select(*MAP_COLUMNS).withColumns({
        "severity": F.col("severity").cast("double"),
        "kind": F.col("kind").cast("string"),
    })
