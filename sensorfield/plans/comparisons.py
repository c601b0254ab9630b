"""Counters compared at the same place and hour: contaminated vehicles, and fixed against mobile counters."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorfield import config
from sensorfield.functions.time import bin_start
from sensorfield.operators.field import Grid
from sensorfield.operators.joins import attach_location


def unit_excess(mobile: DataFrame, grid: Grid | None = None) -> DataFrame:
    """How much each unit reads above others at the same place and hour: ``sensor_id, meetings, readings, excess``.

    A place is the nearest grid node. Where two units or more meet, a unit's difference is its mean less
    the plain average of the other units' means; ``excess`` is the median of its differences. A high one
    points to a contaminated vehicle, since a contaminated place raises all units alike. Readings are
    averaged per unit, place and hour first, so a busy place shuffles one row per unit and hour.
    """
    ix, iy = (grid or Grid.over()).nearest("lon", "lat")
    means = mobile.groupBy(ix.alias("ix"), iy.alias("iy"), bin_start("ts", config.BAND_BIN).alias("hour"), "sensor_id").agg(
        F.avg("cpm").alias("mean"), F.count(F.lit(1)).alias("n"))
    meeting = Window.partitionBy("ix", "iy", "hour")
    met = means.withColumns({"_units": F.count(F.lit(1)).over(meeting), "_sum": F.sum("mean").over(meeting)}).where("_units > 1")
    others = (F.col("_sum") - F.col("mean")) / (F.col("_units") - 1)
    return met.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("meetings"), F.sum("n").alias("readings"), F.median(F.col("mean") - others).alias("excess"))


def passing_readings(radius: float) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """A function from the counters and the merged mobile readings of one tile and hour to the counters that
    readings lie near, each with count, units, mean and deviation of these readings."""
    r2 = round(radius * radius, 12)

    def compare(counters: pd.DataFrame, readings: pd.DataFrame) -> pd.DataFrame:
        # In the order of units, their number is that of the changes between neighbours.
        readings = readings.sort_values("unit")
        lon, lat, unit, n, total, spread = (readings[c].to_numpy() for c in ("lon", "lat", "unit", "n", "total", "spread"))
        found = []
        for at, (x, y) in enumerate(zip(counters["lon"], counters["lat"])):
            near = np.flatnonzero((lon - x) ** 2 + (lat - y) ** 2 <= r2)
            if len(near):
                count = n[near].sum()
                mean = total[near].sum() / count
                squares = (spread[near] + n[near] * (total[near] / n[near] - mean) ** 2).sum()
                found.append((at, count, 1 + np.count_nonzero(np.diff(unit[near])), mean, np.sqrt(squares / max(count - 1, 1))))
        at, *columns = zip(*found) if found else [()] * 5
        return counters.iloc[list(at)].drop(columns=["_tx", "_ty"]).assign(
            **dict(zip(("mobile_n", "mobile_units", "mobile_mean", "mobile_std"), columns)))

    return compare


def near_counters(mobile: DataFrame, counters: DataFrame, radius: float) -> DataFrame:
    """Each counter and hour (``lon, lat, bin_start`` and more) with the mobile readings within ``radius``, bound
    included: adds ``mobile_n, mobile_units, mobile_mean, mobile_std``.

    Both meet in square tiles per hour. A counter lies in one tile, and a reading is also sent to the tiles it
    is within ``radius`` of, so its copies do not grow with the number of counters. Readings of a parked unit
    are merged first.
    """
    width = 4 * radius
    tile = lambda c, shift=0.0: F.floor((F.col(c) + F.lit(shift)) / F.lit(width))
    reach = radius * 1.01
    hour = bin_start("ts", config.BAND_BIN).alias("bin_start")
    merged = mobile.groupBy(hour, F.col("sensor_id").alias("unit"), "lon", "lat").agg(
        F.count(F.lit(1)).alias("n"), F.sum("cpm").alias("total"), (F.var_pop("cpm") * F.count(F.lit(1))).alias("spread"))
    sent = merged.withColumn("_tx", F.explode(F.sequence(tile("lon", -reach), tile("lon", reach)))).withColumn(
        "_ty", F.explode(F.sequence(tile("lat", -reach), tile("lat", reach))))
    placed = counters.withColumns({"_tx": tile("lon"), "_ty": tile("lat")})
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in counters.schema)
    keys = ["bin_start", "_tx", "_ty"]
    return placed.groupBy(*keys).cogroup(sent.groupBy(*keys)).applyInPandas(
        passing_readings(radius), f"{schema}, mobile_n long, mobile_units long, mobile_mean double, mobile_std double")


def _band(prefix: str, z: float) -> dict:
    reach = F.lit(z) * F.coalesce(F.col(f"{prefix}std"), F.lit(0.0)) / F.sqrt(f"{prefix}n")
    return {f"{prefix}ci0": F.col(f"{prefix}mean") - reach, f"{prefix}ci1": F.col(f"{prefix}mean") + reach}


def static_mobile_agreement(static: DataFrame, mobile: DataFrame, sites: DataFrame,
                            radius: float = config.MAX_DIST, z: float = config.BAND_Z) -> DataFrame:
    """Each fixed counter against the mobile units near it, per site and hour with readings of both:
    ``sensor_id, lon, lat, bin_start``, counts, means and confidence bands of both feeds, and whether
    the bands ``agree`` (overlap or touch). A counter that moved has several sites, each compared with
    all its readings; a mobile reading counts at every site near it."""
    sites = sites.select("sensor_id", "lon", "lat").distinct()
    hour = bin_start("ts", config.BAND_BIN).alias("bin_start")
    fixed = static.groupBy("sensor_id", hour).agg(
        F.count(F.lit(1)).alias("static_n"), F.avg("cpm").alias("static_mean"), F.stddev_samp("cpm").alias("static_std"))
    passing = near_counters(mobile, attach_location(fixed, sites), radius)
    both = passing.withColumns(_band("static_", z) | _band("mobile_", z))
    agree = (F.col("static_ci0") <= F.col("mobile_ci1")) & (F.col("mobile_ci0") <= F.col("static_ci1"))
    return both.select("sensor_id", "lon", "lat", "bin_start", "static_n", "static_mean", "static_ci0", "static_ci1",
                       "mobile_n", "mobile_units", "mobile_mean", "mobile_ci0", "mobile_ci1", agree.alias("agree"))
