"""What happened to a sensor over time: hotspot episodes, drift alarms and outages.

Each function takes clean reading tables (see ``sources.tables``) and returns one row per event. Series
are followed in time pieces (``operators.pieces``), so no task holds all rows of a busy sensor.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorfield import config
from sensorfield.functions.time import floor_div, micros_of, ntz
from sensorfield.functions.values import severity
from sensorfield.operators.pieces import running_level, running_sum, running_sums
from sensorfield.plans.analyses import mobile_drift


def hotspot_episodes(mobile: DataFrame, threshold: float = config.HOTSPOT_THRESHOLD) -> DataFrame:
    """Unbroken runs of a unit's readings at or above ``threshold``, by time and arrival: ``sensor_id,
    first_seq, start_ts, end_ts, n, peak_cpm, peak_seq, lon, lat, severity``.

    Place and peak are those of the highest reading, the earliest of equal ones. Hot rows with the
    same number of lower rows before them belong to one run, however many time pieces it spans.
    """
    rows = mobile.select("seq", "ts", "sensor_id", "lon", "lat", "cpm").withColumn(
        "_low", (F.col("cpm") < F.lit(threshold)).cast("double"))
    hot = running_sum(rows, "_low", "_lows").where(F.col("_low") == 0)
    runs = hot.groupBy("sensor_id", "_lows").agg(
        F.min(F.struct("ts", "seq")).alias("_first"), F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("n"),
        F.min(F.struct((-F.col("cpm")).alias("low"), "ts", "seq", "lon", "lat", "cpm")).alias("_peak"))
    return runs.select(
        "sensor_id", F.col("_first.seq").alias("first_seq"), F.col("_first.ts").alias("start_ts"), "end_ts", "n",
        F.col("_peak.cpm").alias("peak_cpm"), F.col("_peak.seq").alias("peak_seq"), "_peak.lon", "_peak.lat",
        severity("_peak.cpm").alias("severity"))


def drift_alarms(mobile: DataFrame, cap: float = config.DESPIKE_CAP, slack: float = config.MOBILE_DEADBAND,
                 alarm: float = config.DRIFT_ALARM) -> DataFrame:
    """Alarms of units whose readings stay above their own background: ``sensor_id, first_seq, onset_ts,
    start_ts, end_ts, n, peak``.

    The level of a unit starts at 0; each thinned reading raises it by the capped reading less
    baseline and slack, never below 0. An alarm is an unbroken run of readings that leave the level at
    ``alarm`` or more. Its onset is the first reading after the level was last at 0.
    """
    step = F.least("cpm", F.lit(cap)) - F.col("baseline") - F.lit(slack)
    rows = mobile_drift(mobile).select("seq", "sensor_id", "ts", step.alias("_step"))
    level = running_level(rows, "_step", "level").withColumn("_shown", F.round("level", 6))
    marks = level.withColumns({
        "_zero": (F.col("_shown") == 0).cast("double"), "_quiet": (F.col("_shown") < F.lit(alarm)).cast("double")})
    placed = running_sums(marks.drop("_step", "_shown"), {"_zeros": "_zero", "_quiets": "_quiet"})
    rises = placed.where("_zero = 0").groupBy("sensor_id", "_zeros", F.when(F.col("_quiet") == 0, F.col("_quiets")).alias("_run")).agg(
        F.min(F.struct("ts", "seq")).alias("_first"), F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("n"),
        F.max("level").alias("peak"))
    # One small row per rise: its onset lies in its quiet part, or in its alarm if the first reading raised it.
    onsets = rises.groupBy("sensor_id", "_zeros").agg(F.min("_first.ts").alias("onset_ts"))
    return rises.where("_run IS NOT NULL").join(onsets, ["sensor_id", "_zeros"]).select(
        "sensor_id", F.col("_first.seq").alias("first_seq"), "onset_ts", F.col("_first.ts").alias("start_ts"),
        "end_ts", "n", "peak")


def hour_of(ts: str, start: datetime = config.STUDY_START) -> Column:
    """The clock hour that holds a time, counted from ``start``."""
    return floor_div(F.timestamp_diff("MICROSECOND", ntz(start), F.col(ts)), micros_of(timedelta(hours=1)))


def both_feeds(static: DataFrame, mobile: DataFrame) -> DataFrame:
    """When each sensor was heard: ``source, sensor_id, ts``. Equal ids in both feeds are two sensors."""
    feeds = [rows.select(F.lit(source).alias("source"), "sensor_id", "ts") for source, rows in (("static", static), ("mobile", mobile))]
    return feeds[0].unionByName(feeds[1])


def silences(heard: Column, hours: int) -> Column:
    """The runs of silent hours, ``first`` to ``last``, among hours 0 to ``hours - 1``, given the heard ones.

    They are the gaps between neighbouring heard hours, so silent hours are never listed one by one.
    """
    marks = F.array_sort(F.array_union(heard, F.array(F.lit(-1).cast("long"), F.lit(hours).cast("long"))))
    gaps = F.zip_with(F.slice(marks, 1, F.size(marks) - 1), F.slice(marks, 2, F.size(marks) - 1),
                      lambda a, b: F.struct((a + 1).alias("first"), (b - 1).alias("last")))
    return F.filter(gaps, lambda gap: gap["first"] <= gap["last"])


def sensor_outages(static: DataFrame, mobile: DataFrame, start: datetime = config.STUDY_START,
                   hours: int = config.STUDY_HOURS) -> DataFrame:
    """When each sensor fell silent in the ``hours`` clock hours from ``start``: ``source, sensor_id,
    silent_from, silent_to, hours``. A sensor heard only at other times is silent throughout."""
    inside = F.when(F.col("hour").between(0, hours - 1), F.col("hour"))
    heard = both_feeds(static, mobile).select("source", "sensor_id", hour_of("ts", start).alias("hour")).distinct()
    sensors = heard.groupBy("source", "sensor_id").agg(F.collect_set(inside).alias("heard"))
    return sensors.select("source", "sensor_id", F.inline(silences(F.col("heard"), hours))).select(
        "source", "sensor_id", hour_start(F.col("first"), start).alias("silent_from"),
        hour_start(F.col("last") + 1, start).alias("silent_to"), (F.col("last") - F.col("first") + 1).alias("hours"))


def hour_start(hour: Column, start: datetime = config.STUDY_START) -> Column:
    """When the given clock hour from ``start`` begins."""
    return F.timestamp_add("HOUR", hour.cast("int"), ntz(start))
