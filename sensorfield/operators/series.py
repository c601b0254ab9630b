"""Series operators: time bins, min/max thinning, filters, log guard, severity, nights, cohorts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorfield import config
from sensorfield.config import Box
from sensorfield.functions.time import bin_index, bin_start, ntz
from sensorfield.functions.values import id_in_range, in_box, log_safe, severity
from sensorfield.operators.joins import broadcast_when_small


def with_bin_start(df: DataFrame, width: timedelta, out: str = "bin_start", ts: str = "ts") -> DataFrame:
    """Add the start of the epoch-aligned, left-closed bin of ``width`` holding ``ts``."""
    return df.withColumn(out, bin_start(ts, width))


def thin_minmax(df: DataFrame, width: timedelta, keys: Sequence[str] = ("sensor_id",),
                value: str = "cpm", order: Sequence[str] = ("ts", "seq")) -> DataFrame:
    """Keep, per key and time bin, the rows with the lowest and with the highest ``value``.

    Among equal values the earliest row by ``order`` wins, for both extremes; a row that is both
    is kept once. Kept rows keep all their columns. The aggregate combines map-side, so a bin's
    rows are reduced to two before they are shuffled. Each column travels once per kept row.
    """
    cols = df.columns
    rest = [c for c in cols if c not in (*keys, value, *order)]
    d = df.withColumn("_bin", bin_index(order[0], width))
    kept = d.groupBy(*keys, "_bin").agg(
        F.min(F.struct(value, *order, *rest)).alias("_lowest"),
        F.min(F.struct((-F.col(value)).alias(value), *order, *rest)).alias("_highest"))

    def row(held: str, value_of: Column) -> Column:
        found = {value: value_of} | {k: F.col(k) for k in keys}
        return F.struct(*[found.get(c, F.col(held)[c]).alias(c) for c in cols])

    rows = F.array_distinct(F.array(row("_lowest", F.col("_lowest")[value]), row("_highest", -F.col("_highest")[value])))
    return kept.select(F.explode(rows).alias("_r")).select(*[F.col("_r")[c].alias(c) for c in cols])


def filter_id_range(df: DataFrame, lo: int = config.MOBILE_ID_MIN, hi: int = config.MOBILE_ID_MAX,
                    column: str = "sensor_id") -> DataFrame:
    """Keep rows whose id is non-null and within ``[lo, hi]``."""
    return df.where(id_in_range(column, lo, hi))


def filter_bbox(df: DataFrame, box: Box = config.BOX, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Keep rows whose position is non-null and inside the inclusive box."""
    return df.where(in_box(lon, lat, box))


def time_slice(df: DataFrame, end: datetime, window: timedelta, ts: str = "ts") -> DataFrame:
    """Keep rows in the trailing window ``(end - window, end]``."""
    return df.where((F.col(ts) > ntz(end - window)) & (F.col(ts) <= ntz(end)))


def before(df: DataFrame, cutoff: datetime, ts: str = "ts") -> DataFrame:
    """Keep rows strictly before ``cutoff``."""
    return df.where(F.col(ts) < ntz(cutoff))


def despike(df: DataFrame, cap: float = config.DESPIKE_CAP, value: str = "cpm") -> DataFrame:
    """Remove readings at or above ``cap``; removed rows are not replaced."""
    return df.where(F.col(value) < F.lit(cap))


def hotspots(df: DataFrame, threshold: float = config.HOTSPOT_THRESHOLD, value: str = "cpm") -> DataFrame:
    """Keep readings at or above ``threshold``."""
    return df.where(F.col(value) >= F.lit(threshold))


def with_severity(df: DataFrame, out: str = "severity", value: str = "cpm") -> DataFrame:
    """Add the hotspot severity score in [0, 1]."""
    return df.withColumn(out, severity(value))


def with_log_safe(df: DataFrame, out: str = "cpm_log", value: str = "cpm") -> DataFrame:
    """Add a log-axis-safe copy of the reading: 0.1 where it is <= 0."""
    return df.withColumn(out, log_safe(value))


def tag_intervals(df: DataFrame, intervals: Sequence[tuple[datetime, datetime]] = config.NIGHTS,
                  ts: str = "ts") -> DataFrame:
    """Add ``interval_id`` (1-based, null outside every interval) and ``night``.

    Intervals are half-open ``[start, end)``. They are a short list of parameters, so the lookup
    is a generated ``CASE`` expression rather than a join.
    """
    tag = F.lit(None).cast("int")
    for i, (start, end) in reversed(list(enumerate(intervals, start=1))):
        tag = F.when((F.col(ts) >= ntz(start)) & (F.col(ts) < ntz(end)), F.lit(i)).otherwise(tag)
    return df.withColumn("interval_id", tag).withColumn("night", F.col("interval_id").isNotNull())


def select_roster(df: DataFrame, roster: Sequence[int] = config.STATIC_ROSTER,
                  column: str = "sensor_id") -> DataFrame:
    """Keep rows of the listed sensors (a semi join with a literal list)."""
    return df.where(F.col(column).isin(*[int(s) for s in roster]))


def select_cohorts(df: DataFrame, groups: DataFrame) -> DataFrame:
    """Repeat each reading once per group holding its sensor, adding ``group_name, member``.

    ``groups`` has ``group_name, position, sensor_id``. It is a short watch list, broadcast after
    its size is checked; a larger one is joined by shuffle.
    """
    g = groups.select("group_name", F.col("position").alias("member"), "sensor_id")
    return df.join(broadcast_when_small(g), "sensor_id")
