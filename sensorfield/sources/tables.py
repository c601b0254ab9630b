"""Readers for the stored reading tables and their clean views.

The stored tables keep every received row, dirty ones included. The clean views apply the rules
every analysis shares, as plain filters that Spark pushes into the Parquet scan where it can:

- mobile: time, id, position and reading present, reading finite, id in the fleet's range and
  position inside the valid box;
- static: time, id and reading present and the reading finite; any id is accepted;
- sites: id and position present and inside the valid box.

Re-sent copies stay separate rows; ``seq`` (arrival order) breaks ties of ``ts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorfield import config
from sensorfield.config import Box
from sensorfield.functions.values import id_in_range, in_box, is_finite

MOBILE_COLUMNS = ("seq", "ts", "sensor_id", "lon", "lat", "cpm", "user_id")
STATIC_COLUMNS = ("seq", "ts", "sensor_id", "cpm")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table, ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def clean_mobile(df: DataFrame, box: Box = config.BOX, id_min: int = config.MOBILE_ID_MIN,
                 id_max: int = config.MOBILE_ID_MAX) -> DataFrame:
    """Mobile rows usable for analysis; columns ``seq, ts, sensor_id, lon, lat, cpm, user_id``."""
    return df.select(*MOBILE_COLUMNS).where(
        F.col("ts").isNotNull()
        & id_in_range("sensor_id", id_min, id_max)
        & in_box("lon", "lat", box)
        & is_finite("cpm")
    )


def clean_static(df: DataFrame) -> DataFrame:
    """Fixed-counter rows usable for analysis; columns ``seq, ts, sensor_id, cpm``."""
    return df.select(*STATIC_COLUMNS).where(
        F.col("ts").isNotNull() & F.col("sensor_id").isNotNull() & is_finite("cpm")
    )


def clean_sites(df: DataFrame, box: Box = config.BOX) -> DataFrame:
    """Sites inside the box; repeated and moved sites all stay. Columns ``sensor_id, lon, lat``."""
    return df.select("sensor_id", "lon", "lat").where(
        F.col("sensor_id").isNotNull() & in_box("lon", "lat", box)
    )


def mobile_readings(spark: SparkSession, root: str) -> DataFrame:
    return clean_mobile(read_table(spark, root, "mobile_readings"))


def static_readings(spark: SparkSession, root: str) -> DataFrame:
    return clean_static(read_table(spark, root, "static_readings"))


def sensor_sites(spark: SparkSession, root: str) -> DataFrame:
    return clean_sites(read_table(spark, root, "sensor_sites"))


def landmarks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landmarks").select("label", "kind", "lon", "lat")


def sensor_groups(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sensor_groups").select("group_name", "position", "sensor_id")
