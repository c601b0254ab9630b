"""Contaminated areas of the map: their outline in every hour, who went through them, and where fixed
counters are missing. All start from the kernel fields of ``plans.fields``."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorfield import config
from sensorfield.operators.components import connect
from sensorfield.operators.field import Frames, Grid, frame_span, grid_nodes
from sensorfield.operators.joins import broadcast_when_small
from sensorfield.session import cut_lineage


def outline(nodes: pd.DataFrame) -> pd.DataFrame:
    """Name the region of each hot node of one frame by its first node, by flood fill over the grid."""
    places = list(zip(nodes["ix"], nodes["iy"]))
    left, first = set(places), {}
    for start in sorted(places):
        found = [start] if start in left else []
        left.difference_update(found)
        while found:
            ix, iy = place = found.pop()
            first[place] = start
            near = left.intersection(((ix - 1, iy), (ix + 1, iy), (ix, iy - 1), (ix, iy + 1)))
            left -= near
            found += near
    named = [first[place] for place in places]
    return nodes.assign(first_ix=[ix for ix, _ in named], first_iy=[iy for _, iy in named])


def hot_nodes(field: DataFrame, level: float = config.REGION_LEVEL, grid: Grid | None = None) -> DataFrame:
    """Nodes whose estimate is at ``level`` or above, to six decimals, with their region and area:
    ``frame, ix, iy, lon, lat, z, region, area``.

    A region joins neighbouring hot nodes of one frame; an area joins regions of consecutive frames that
    share a node. Both are named by a number that orders them by frame, ``ix`` and ``iy`` of their first
    node (see ``named``). A task outlines one frame, which holds at most the nodes of the grid.
    """
    grid = grid or Grid.over()
    hot = field.where(F.round("z", 6) >= F.lit(level)).select("frame", "ix", "iy", "lon", "lat", "z")
    schema = "frame int, ix int, iy int, lon double, lat double, z double, first_ix int, first_iy int"
    number = (F.col("frame").cast("long") * grid.nx + F.col("first_ix")) * grid.ny + F.col("first_iy")
    outlined = cut_lineage(
        hot.groupBy("frame").applyInPandas(outline, schema).withColumn("region", number).drop("first_ix", "first_iy"),
        hot.sparkSession, "hot-regions")
    after = outlined.select((F.col("frame") - 1).alias("frame"), "ix", "iy", F.col("region").alias("b"))
    links = outlined.select("frame", "ix", "iy", F.col("region").alias("a")).join(after, ["frame", "ix", "iy"]).select("a", "b").distinct()
    areas = connect(links).select(F.col("node").alias("region"), "component")
    return outlined.join(areas, "region", "left").withColumn("area", F.coalesce("component", "region")).drop("component")


def named(number: str, prefix: str, frames: Frames, grid: Grid) -> list:
    """Columns ``<prefix>ts, <prefix>ix, <prefix>iy``: the first node behind a region's or area's number."""
    rest = F.expr(f"{number} div {grid.ny}")
    return [frames.frame_ts(F.expr(f"{number} div {grid.size}")).alias(f"{prefix}ts"),
            (rest % grid.nx).cast("int").alias(f"{prefix}ix"), (F.col(number) % grid.ny).cast("int").alias(f"{prefix}iy")]


def field_regions(nodes: DataFrame, frames: Frames = Frames(), grid: Grid | None = None) -> DataFrame:
    """One row per region of ``hot_nodes``: its frame and first node, size, centre, mean and peak, and the
    first region of its area."""
    grid = grid or Grid.over()
    regions = nodes.groupBy("region", "area").agg(
        F.count(F.lit(1)).alias("nodes"), F.avg("lon").alias("lon"), F.avg("lat").alias("lat"),
        F.avg("z").alias("mean_z"), F.max("z").alias("peak_z"))
    return regions.select(*named("region", "frame_", frames, grid), "nodes", "lon", "lat", "mean_z", "peak_z",
                          *named("area", "area_", frames, grid)).withColumnsRenamed({"frame_ix": "ix", "frame_iy": "iy"})


def area_visitors(mobile: DataFrame, nodes: DataFrame, frames: Frames = Frames(), grid: Grid | None = None) -> DataFrame:
    """Mobile units with readings in a contaminated area: ``area_ts, area_ix, area_iy, sensor_id, first_ts,
    last_ts, readings, peak_cpm``.

    A reading belongs to the frame that ends its hour and to its nearest node. Readings are summed up per
    unit, frame and node before they meet the areas, so a crowded place is no single task's work.
    """
    grid = grid or Grid.over()
    ix, iy = grid.nearest("lon", "lat")
    hours = frame_span(mobile, replace(frames, window=frames.step)).withColumnRenamed("first_frame", "frame")
    seen = hours.groupBy("frame", ix.alias("ix"), iy.alias("iy"), "sensor_id").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("readings"), F.max("cpm").alias("peak_cpm"))
    inside = seen.join(broadcast_when_small(nodes.select("frame", "ix", "iy", "area")), ["frame", "ix", "iy"])
    return inside.groupBy("area", "sensor_id").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("readings").alias("readings"),
        F.max("peak_cpm").alias("peak_cpm")).select(
        *named("area", "area_", frames, grid), "sensor_id", "first_ts", "last_ts", "readings", "peak_cpm")


def choose_places(grid: Grid, radius: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """A function from the blind hours of all nodes to the places that serve them, most useful first."""
    reach_x, reach_y = int(radius / grid.lon_step) + 1, int(radius / grid.lat_step) + 1
    offsets = [(dx, dy) for dx in range(-reach_x, reach_x + 1) for dy in range(-reach_y, reach_y + 1)
               if (dx * grid.lon_step) ** 2 + (dy * grid.lat_step) ** 2 <= radius * radius]
    nx, ny = grid.nx, grid.ny

    def choose(nodes: pd.DataFrame) -> pd.DataFrame:
        blind = np.zeros((nx + 2 * reach_x, ny + 2 * reach_y), np.int64)
        blind[nodes["ix"] + reach_x, nodes["iy"] + reach_y] = nodes["blind"]
        window = np.array(offsets).T
        gain = np.zeros_like(blind)
        inner = np.s_[reach_x:reach_x + nx, reach_y:reach_y + ny]
        for dx, dy in offsets:
            gain[inner] += blind[reach_x + dx:reach_x + dx + nx, reach_y + dy:reach_y + dy + ny]
        rows, remaining = [], int(blind.sum())
        while remaining:
            ix, iy = np.unravel_index(gain[inner].argmax(), (nx, ny))
            served = window + [[ix + reach_x], [iy + reach_y]]
            hours = blind[tuple(served)]
            remaining -= int(hours.sum())
            rows.append((len(rows) + 1, ix, iy, int(hours.sum()), remaining))
            blind[tuple(served)] = 0
            for x, y, lost in zip(*served[:, hours > 0], hours[hours > 0]):
                near = window + [[x], [y]]
                near = near[:, (near[0] >= reach_x) & (near[0] < reach_x + nx) & (near[1] >= reach_y) & (near[1] < reach_y + ny)]
                gain[tuple(near)] -= lost
        return pd.DataFrame(rows, columns=["rank", "ix", "iy", "gain", "remaining"])

    return choose


def counter_placement(field: DataFrame, frames: Frames = Frames(), grid: Grid | None = None,
                      radius: float = config.MAX_DIST) -> DataFrame:
    """Places for new fixed counters until no node lacks an estimate: ``rank, ix, iy, lon, lat, gain, remaining``.

    A node is blind in the frames in which ``field`` does not hold it, and a counter serves all nodes within
    ``radius``. Each place is the node that serves the most blind hours left, the first by ``ix`` and
    ``iy`` of equal ones. Spark counts the blind hours; one task chooses among the nodes of the grid, whose
    number does not depend on the readings.
    """
    grid = grid or Grid.over()
    seen = field.groupBy("ix", "iy").agg(F.count(F.lit(1)).alias("seen"))
    blind = grid_nodes(field.sparkSession, grid).join(seen, ["ix", "iy"], "left").select(
        "ix", "iy", (F.lit(frames.count) - F.coalesce("seen", F.lit(0))).alias("blind"))
    chosen = blind.withColumn("_all", F.lit(0)).groupBy("_all").applyInPandas(choose_places(grid, radius), "rank int, ix int, iy int, gain long, remaining long")
    return chosen.select("rank", "ix", "iy", grid.node_lon(F.col("ix")).alias("lon"), grid.node_lat(F.col("iy")).alias("lat"),
                         "gain", "remaining")
