"""Per-sensor order, paths and labels, and aggregates over small point tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorfield import config
from sensorfield.functions.time import bin_start
from sensorfield.functions.values import user_or_null
from sensorfield.operators.pieces import ordered_array, running_rank, with_previous


def order_series(df: DataFrame, out: str = "position") -> DataFrame:
    """Add each row's 1-based position within its sensor, ordered by ``ts`` then ``seq``."""
    return running_rank(df, out)


def thin_trajectory(df: DataFrame) -> DataFrame:
    """Keep each sensor's first row and every row whose ``(lon, lat)`` differs exactly from the
    row just before it (by ``ts, seq``). A return to an earlier place is kept."""
    d = with_previous(df, ["lon", "lat"])
    moved = (F.col("_prev.lon") != F.col("lon")) | (F.col("_prev.lat") != F.col("lat"))
    return d.where(F.col("_first") | moved).drop("_prev", "_first")


def trajectory_paths(vertices: DataFrame, piece: timedelta = config.SERIES_PIECE) -> DataFrame:
    """One row per sensor: ``sensor_id, n_vertices, path``, the vertices ``(ts, seq, lon, lat)``
    in time order. Each time piece is sorted in its own task before the pieces are joined."""
    item = F.struct("ts", "seq", "lon", "lat")
    paths = ordered_array(vertices, item, "path", piece=piece)
    return paths.select("sensor_id", F.size("path").cast("long").alias("n_vertices"), "path")


def trajectory_pieces(vertices: DataFrame, piece: timedelta = config.SERIES_PIECE) -> DataFrame:
    """One row per sensor and epoch-aligned time piece that holds a vertex: ``sensor_id, piece_start,
    n_vertices, path``. A sensor's pieces joined in time order are its ``trajectory_paths``."""
    item = F.struct("ts", "seq", "lon", "lat")
    pieces = vertices.groupBy("sensor_id", bin_start("ts", piece).alias("piece_start")).agg(
        F.array_sort(F.collect_list(item)).alias("path"))
    return pieces.select("sensor_id", "piece_start", F.size("path").cast("long").alias("n_vertices"), "path")


LABEL_DASH = " — "


def sensor_labels(df: DataFrame) -> DataFrame:
    """One row per sensor: ``sensor_id, user_id, label``.

    ``user_id`` is the handle of the sensor's earliest row (``ts, seq``) that has one; the label is
    the id, followed by an em dash and the handle when there is one.
    """
    user = user_or_null("user_id")
    first = F.min(F.when(user.isNotNull(), F.struct("ts", "seq", user.alias("u"))))
    return (
        df.groupBy("sensor_id")
        .agg(first["u"].alias("user_id"))
        .withColumn(
            "label",
            F.when(F.col("user_id").isNull(), F.col("sensor_id").cast("string")).otherwise(
                F.concat(F.col("sensor_id").cast("string"), F.lit(LABEL_DASH), F.col("user_id"))),
        )
    )


def padded_extent(points: DataFrame, pad: float = config.LANDMARK_PAD) -> DataFrame:
    """One row: the bounding box of ``lon, lat`` widened by ``pad`` on every side."""
    return points.agg(
        (F.min("lon") - pad).alias("lon_min"),
        (F.max("lon") + pad).alias("lon_max"),
        (F.min("lat") - pad).alias("lat_min"),
        (F.max("lat") + pad).alias("lat_max"),
    )
