"""Readings summed up for people and maps: personal exposure, and map tiles of every zoom level."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorfield import config
from sensorfield.config import Box
from sensorfield.functions.time import bin_start
from sensorfield.functions.values import stripped
from sensorfield.session import cut_lineage


def personal_exposure(mobile: DataFrame, missing: Sequence[str] = config.NO_PERSON) -> DataFrame:
    """What each person met over all units they carried: ``person, units, hours, exposure, worst_hour,
    worst_exposure``.

    A person is a handle without outer white space and case; ``missing`` ones name nobody. An hour adds 60
    times the mean of its readings, negative ones counting as 0. The worst hour is the earliest of those
    that are highest to six decimals.
    """
    person = F.lower(stripped("user_id"))
    rows = mobile.select(person.alias("person"), bin_start("ts", config.BAND_BIN).alias("hour"), "sensor_id",
                         F.greatest("cpm", F.lit(0.0)).alias("cpm")).where(F.col("person").isNotNull() & ~F.col("person").isin(*missing))
    by_unit = rows.groupBy("person", "hour", "sensor_id").agg(F.sum("cpm").alias("s"), F.count(F.lit(1)).alias("n"))
    units = by_unit.groupBy("person").agg(F.count_distinct("sensor_id").alias("units"))
    hours = by_unit.groupBy("person", "hour").agg((60 * F.sum("s") / F.sum("n")).alias("met"))
    worst = F.min(F.struct((-F.round("met", 6)).alias("low"), "hour", "met"))
    return hours.groupBy("person").agg(
        F.count(F.lit(1)).alias("hours"), F.sum("met").alias("exposure"), worst.alias("_worst")).join(units, "person").select(
        "person", "units", "hours", "exposure", F.col("_worst.hour").alias("worst_hour"), F.col("_worst.met").alias("worst_exposure"))


def map_tiles(mobile: DataFrame, zooms: int = config.TILE_ZOOMS, box: Box = config.BOX,
              threshold: float = config.HOTSPOT_THRESHOLD) -> DataFrame:
    """Readings per map tile and day at every zoom from 0 to ``zooms``: ``zoom, x, y, day, n, units, hot,
    mean_cpm, peak_cpm, peak_seq``.

    Zoom z cuts the box into 2^z by 2^z tiles. Readings are read once and summed per unit in the smallest
    tiles; a larger tile's numbers are halved tile numbers, so each zoom comes from the sums of the next one.
    """
    side = 2 ** zooms

    def tile(c: str, low: float, high: float):
        return F.least(F.floor((F.col(c) - F.lit(low)) / F.lit(round(high - low, 12)) * side), F.lit(side - 1)).cast("int")

    peak = F.min(F.struct((-F.col("cpm")).alias("low"), "ts", "seq", "cpm"))
    smallest = mobile.groupBy(
        tile("lon", box.lon_min, box.lon_max).alias("x"), tile("lat", box.lat_min, box.lat_max).alias("y"),
        F.to_date("ts").alias("day"), "sensor_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("cpm") >= F.lit(threshold)).alias("hot"),
        F.sum("cpm").alias("total"), peak.alias("peak"))
    sums = [F.sum("n").alias("n"), F.sum("hot").alias("hot"), F.sum("total").alias("total"), F.min("peak").alias("peak")]
    every, units = [], smallest
    for zoom in range(zooms, -1, -1):
        units = cut_lineage(units, mobile.sparkSession, "tile-units")
        every.append(units.groupBy(F.lit(zoom).alias("zoom"), "x", "y", "day").agg(F.count(F.lit(1)).alias("units"), *sums))
        units = units.groupBy(*(F.shiftright(c, 1).alias(c) for c in ("x", "y")), "day", "sensor_id").agg(*sums)
    tiles = reduce(DataFrame.unionByName, every)
    return tiles.select("zoom", "x", "y", "day", "n", "units", "hot", (F.col("total") / F.col("n")).alias("mean_cpm"),
                        F.col("peak.cpm").alias("peak_cpm"), F.col("peak.seq").alias("peak_seq"))
