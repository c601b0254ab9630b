"""Gaussian-kernel fields over a regular grid.

For a node ``g`` and the points ``i`` of one frame::

    d2_i    = (g.lon - lon_i)^2 + (g.lat - lat_i)^2        planar, in degrees
    k_i     = obs_weight_i * exp(-d2_i / (2 * sigma^2))
    support = sum(k_i)
    z       = sum(k_i * value_i) / max(support, 1e-12)
    masked when support < min_support or sqrt(min(d2_i)) > max_dist

Frames overlap, so points are first grouped by the frames that hold them. Each group is summed up once,
and a frame adds up the sums of its groups.

Points of one group that share a position are merged first. Two methods then give the sums:

- exact (no reach): the kernel factorises along lon and lat, so the sums of one group's points at
  all nodes are two small matrix products, computed with NumPy in ``mapInPandas`` tasks. Tasks take
  ranges of equal size in the order of groups, and Spark adds up the sums of groups that lie in
  several ranges. Every point counts at every node.
- bounded (a reach ``R``): in the same tasks, each point counts only at the nodes within ``R``. A
  point beyond ``R`` would add at most ``w * exp(-R^2 / (2 sigma^2))`` to the support.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorfield import config
from sensorfield.config import Box
from sensorfield.functions.time import floor_div, micros_of, ntz


@dataclass(frozen=True)
class Grid:
    """A regular grid of ``nx * ny`` nodes spanning a box, both edges included."""

    lon_min: float
    lat_min: float
    lon_span: float
    lat_span: float
    nx: int
    ny: int

    @classmethod
    def over(cls, box: Box = config.BOX, nx: int = config.GRID_NX, ny: int = config.GRID_NY) -> Grid:
        # The box is given in decimal degrees; rounding the spans removes the binary error of
        # the subtraction, so node positions follow lon_min + ix * span / (nx - 1) exactly.
        return cls(box.lon_min, box.lat_min, round(box.lon_max - box.lon_min, 12),
                   round(box.lat_max - box.lat_min, 12), nx, ny)

    @property
    def lon_step(self) -> float:
        return self.lon_span / (self.nx - 1)

    @property
    def lat_step(self) -> float:
        return self.lat_span / (self.ny - 1)

    def node_lon(self, ix: Column) -> Column:
        return F.lit(self.lon_min) + ix * F.lit(self.lon_span) / F.lit(self.nx - 1)

    def node_lat(self, iy: Column) -> Column:
        return F.lit(self.lat_min) + iy * F.lit(self.lat_span) / F.lit(self.ny - 1)

    def nearest(self, lon: str, lat: str) -> tuple[Column, Column]:
        """Indexes of the node nearest to a position inside the grid."""
        ix = F.floor((F.col(lon) - F.lit(self.lon_min)) * (self.nx - 1) / F.lit(self.lon_span) + 0.5)
        iy = F.floor((F.col(lat) - F.lit(self.lat_min)) * (self.ny - 1) / F.lit(self.lat_span) + 0.5)
        return ix.cast("int"), iy.cast("int")

    @property
    def size(self) -> int:
        return self.nx * self.ny


@dataclass(frozen=True)
class Kernel:
    """Kernel width, the two masks and the reach of each point (``None``: every node)."""

    sigma: float = config.SIGMA
    max_dist: float = config.MAX_DIST
    min_support: float = config.MIN_SUPPORT
    reach: float | None = None

    def with_reach(self, sigmas: float | None) -> Kernel:
        return Kernel(self.sigma, self.max_dist, self.min_support,
                      None if sigmas is None else sigmas * self.sigma)


def grid_nodes(spark: SparkSession, grid: Grid) -> DataFrame:
    """All nodes: ``ix, iy, lon, lat`` (``ix`` along lon, ``iy`` along lat)."""
    ids = spark.range(grid.size)
    ix = (F.col("id") % grid.nx).cast("int")
    iy = floor_div(F.col("id"), grid.nx).cast("int")
    return ids.select(ix.alias("ix"), iy.alias("iy")).select(
        "ix", "iy", grid.node_lon(F.col("ix")).alias("lon"), grid.node_lat(F.col("iy")).alias("lat"))


@dataclass(frozen=True)
class Frames:
    """Frame times ``start + k * step`` for ``k = 0 .. count - 1``, each over ``(t - window, t]``."""

    start: datetime = config.FRAME_START
    end: datetime = config.FRAME_END
    step: timedelta = config.FRAME_STEP
    window: timedelta = config.FRAME_WINDOW

    @property
    def count(self) -> int:
        return micros_of(self.end - self.start) // micros_of(self.step) + 1

    def frame_ts(self, k: Column) -> Column:
        return F.timestamp_add("MICROSECOND", k.cast("long") * F.lit(micros_of(self.step)), ntz(self.start))


def frame_span(points: DataFrame, frames: Frames, ts: str = "ts") -> DataFrame:
    """Add ``first_frame`` and ``last_frame``, the frames whose trailing windows hold the point; points in no
    frame are left out.

    With ``d = ts - start``, frame ``k`` holds the point when ``k * step - window < d <= k * step``,
    so ``k`` runs from ``ceil(d / step)`` to ``ceil((d + window) / step) - 1``, cut to the
    calendar. The windows are open on the left and closed on the right. Points outside all windows go by
    comparing times, which costs far less than ``d``; it is worked out once for each point left.
    """
    step, window = micros_of(frames.step), micros_of(frames.window)
    last_frame = frames.start + (frames.count - 1) * frames.step
    held = points.where((F.col(ts) > ntz(frames.start - frames.window)) & (F.col(ts) <= ntz(last_frame)))
    d = F.col("_since_start")
    first = F.greatest(-floor_div(-d, step), F.lit(0)).cast("int")
    last = F.least(-floor_div(-(d + F.lit(window)), step) - 1, F.lit(frames.count - 1)).cast("int")
    spans = held.withColumn("_since_start", F.timestamp_diff("MICROSECOND", ntz(frames.start), F.col(ts))).withColumns(
        {"first_frame": first, "last_frame": last}).drop("_since_start")
    # Windows shorter than a step leave gaps between them.
    return spans if window >= step else spans.where("first_frame <= last_frame")


def each_frame(spans: DataFrame) -> DataFrame:
    """Repeat each row of ``frame_span`` for every ``frame`` of its span."""
    return spans.withColumn("frame", F.explode(F.sequence("first_frame", "last_frame"))).drop("first_frame", "last_frame")


def assign_frames(points: DataFrame, frames: Frames, ts: str = "ts") -> DataFrame:
    """Add ``frame`` (index) for every frame whose trailing window holds the point."""
    return each_frame(frame_span(points, frames, ts))


def neighbours(points: DataFrame, grid: Grid, reach: float) -> DataFrame:
    """Pair each point (``lon, lat``) with the nodes within ``reach``: adds ``ix, iy, d2``.

    The index ranges are one node wider than the reach on each side and the exact ``d2 <= R^2``
    test decides, so no node within the reach is lost to rounding.
    """
    lon, lat = F.col("lon"), F.col("lat")
    r2 = reach * reach
    ix_lo = F.greatest(F.floor((lon - F.lit(reach + grid.lon_min)) / F.lit(grid.lon_step)), F.lit(0))
    ix_hi = F.least(F.ceil((lon + F.lit(reach - grid.lon_min)) / F.lit(grid.lon_step)), F.lit(grid.nx - 1))
    by_lon = (
        points.withColumns({"_lo": ix_lo.cast("int"), "_hi": ix_hi.cast("int")})
        .where(F.col("_lo") <= F.col("_hi"))
        .withColumn("ix", F.explode(F.sequence("_lo", "_hi")))
        .withColumn("_dx2", F.pow(grid.node_lon(F.col("ix")) - lon, 2))
        .where(F.col("_dx2") <= F.lit(r2))
    )
    rest = F.sqrt(F.lit(r2) - F.col("_dx2"))
    iy_lo = F.greatest(F.floor((lat - rest - F.lit(grid.lat_min)) / F.lit(grid.lat_step)), F.lit(0))
    iy_hi = F.least(F.ceil((lat + rest - F.lit(grid.lat_min)) / F.lit(grid.lat_step)), F.lit(grid.ny - 1))
    return (
        by_lon.withColumns({"_lo": iy_lo.cast("int"), "_hi": iy_hi.cast("int")})
        .where(F.col("_lo") <= F.col("_hi"))
        .withColumn("iy", F.explode(F.sequence("_lo", "_hi")))
        .withColumn("d2", F.col("_dx2") + F.pow(grid.node_lat(F.col("iy")) - lat, 2))
        .where(F.col("d2") <= F.lit(r2))
        .drop("_lo", "_hi", "_dx2")
    )


def merge_coincident(points: DataFrame, keys: Sequence[str], weight: str = "obs_weight",
                     value: str = "value") -> DataFrame:
    """Merge points of one key that share an exact position: ``*keys, lon, lat, _w, _wv``.

    Points at one position have the same kernel weight at every node, so summing ``w`` and
    ``w * value`` first changes nothing in the field; parked units report many such points.
    """
    return points.groupBy(*keys, "lon", "lat").agg(
        F.sum(weight).alias("_w"), F.sum(F.col(weight) * F.col(value)).alias("_wv"))


SUMS_SCHEMA = "ix int, iy int, support double, _wsum double, _min_d2 double"
# Merged points whose kernel factors a task holds at a time.
CHUNK_POINTS = 4_000


def _nearest_finder(grid: Grid, reach: float):
    """``(start, update, read)`` for the squared distance from every node to its nearest point, exact for
    nodes within ``reach`` of a point and infinite for those with no point near.

    Points are taken by their nearest node, whose neighbours are visited from near to far. A neighbour that
    already has a nearer point than this cell can offer is passed over, so most points are tested at few nodes.
    """
    import numpy as np

    nx, ny, lon_min, lat_min = grid.nx, grid.ny, grid.lon_min, grid.lat_min
    lon_step, lat_step = grid.lon_step, grid.lat_step
    node_lon = lon_min + np.arange(nx) * grid.lon_span / (nx - 1)
    node_lat = lat_min + np.arange(ny) * grid.lat_span / (ny - 1)
    kx, ky = int(np.ceil(reach / lon_step)) + 1, int(np.ceil(reach / lat_step)) + 1
    # A margin around the grid holds cells of points just outside it; its nodes never need a point.
    height = ny + 4 * ky

    def least(dx: int, dy: int) -> float:
        """Just below the least squared distance from a point to the node ``dx, dy`` steps from its own."""
        return (1 - 1e-6) * ((max(abs(dx) - 0.5, 0) * lon_step) ** 2 + (max(abs(dy) - 0.5, 0) * lat_step) ** 2)

    offsets = sorted((least(dx, dy), dx, dy) for dx in range(-kx, kx + 1) for dy in range(-ky, ky + 1)
                     if least(dx, dy) <= reach * reach)

    def start() -> np.ndarray:
        near = np.full((nx + 4 * kx, height), -1.0)
        near[2 * kx:2 * kx + nx, 2 * ky:2 * ky + ny] = np.inf
        return near

    def update(near: np.ndarray, lon: np.ndarray, lat: np.ndarray) -> None:
        cx = np.rint((lon - lon_min) / lon_step).astype(np.int64)
        cy = np.rint((lat - lat_min) / lat_step).astype(np.int64)
        inside = (cx >= -kx) & (cx < nx + kx) & (cy >= -ky) & (cy < ny + ky)
        cell = ((cx + 2 * kx) * height + cy + 2 * ky)[inside]
        order = np.argsort(cell, kind="stable")
        lon, lat = lon[inside][order], lat[inside][order]
        cells, first, count = np.unique(cell[order], return_index=True, return_counts=True)
        flat = near.reshape(-1)
        for bound, dx, dy in offsets:
            found = np.flatnonzero(flat[cells + (dx * height + dy)] > bound)
            if not len(found):
                continue
            node, sizes = cells[found] + (dx * height + dy), count[found]
            begin = np.cumsum(sizes) - sizes
            rows = np.repeat(first[found] - begin, sizes) + np.arange(sizes.sum())
            x, y = node_lon[node // height - 2 * kx], node_lat[node % height - 2 * ky]
            d2 = (np.repeat(x, sizes) - lon[rows]) ** 2 + (np.repeat(y, sizes) - lat[rows]) ** 2
            flat[node] = np.minimum(flat[node], np.minimum.reduceat(d2, begin))

    def read(near: np.ndarray) -> np.ndarray:
        return near[2 * kx:2 * kx + nx, 2 * ky:2 * ky + ny]

    return start, update, read


def _separable_sums(grid: Grid, kernel: Kernel, keys: list[str]):
    """A function over merged points in the order of their keys. Each run of one key gives the kernel sums at
    every node, and the squared distance to the nearest point for nodes within ``max_dist``.

    The Gaussian factorises, ``exp(-(dx^2 + dy^2) / 2s^2) = gx * gy``, so the sums over all points
    are two matrix products, ``gx^T @ (gy * w)`` and ``gx^T @ (gy * w * v)``. With a reach, nodes are summed column
    by column, since the latitudes within reach of a point depend on the column's distance.
    """
    import numpy as np
    import pandas as pd

    # Only plain numbers enter the task closure, so executors need nothing but NumPy and pandas.
    nx, ny = grid.nx, grid.ny
    node_lon = grid.lon_min + np.arange(nx) * grid.lon_span / (nx - 1)
    node_lat = grid.lat_min + np.arange(ny) * grid.lat_span / (ny - 1)
    two_s2 = 2.0 * kernel.sigma * kernel.sigma
    start, update, read = _nearest_finder(grid, kernel.max_dist)
    keys, chunk = list(keys), CHUNK_POINTS if kernel.reach is None else min(CHUNK_POINTS, 500)
    reach2 = None if kernel.reach is None else kernel.reach ** 2

    def rows(key: tuple, sums: np.ndarray, near: np.ndarray) -> pd.DataFrame:
        out = pd.DataFrame({
            "ix": np.repeat(np.arange(nx, dtype=np.int32), ny), "iy": np.tile(np.arange(ny, dtype=np.int32), nx),
            "support": sums[:, :ny].ravel(), "_wsum": sums[:, ny:].ravel(), "_min_d2": read(near).ravel(),
        })
        for at, (name, value) in enumerate(zip(keys, key)):
            out.insert(at, name, value)
        return out

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            for key, pdf in batch.groupby(keys, sort=False, dropna=False):
                if key != held:
                    if held is not None:
                        yield rows(held, sums, near)
                    held, sums, near = key, np.zeros((nx, 2 * ny)), start()
                for at in range(0, len(pdf), chunk):
                    lon, lat, w, wv = pdf[["lon", "lat", "_w", "_wv"]].iloc[at:at + chunk].to_numpy(float).T
                    dx2 = (node_lon[None, :] - lon[:, None]) ** 2
                    dy2 = (node_lat[None, :] - lat[:, None]) ** 2
                    gx, gy = np.exp(-dx2 / two_s2), np.exp(-dy2 / two_s2)
                    if reach2 is None:
                        sums += gx.T @ np.hstack((gy * w[:, None], gy * wv[:, None]))
                    else:
                        weights = np.stack((w, wv))
                        for ix in np.flatnonzero(dx2.min(axis=0) <= reach2):
                            within = gy * (dy2 <= (reach2 - dx2[:, ix])[:, None])
                            sums[ix] += ((weights * gx[:, ix]) @ within).ravel()
                    update(near, lon, lat)
        if held is not None:
            yield rows(held, sums, near)

    return run


def _part_sums(points: DataFrame, keys: list[str], grid: Grid, kernel: Kernel,
               parts: int | None) -> DataFrame:
    # Ranges of equal size give every task a few whole keys or a part of a large one. So tasks are even, a task
    # holds the sums of one key at a time, and the rows shuffled number nodes times (keys + tasks), whatever the
    # readings. The point table is small but its kernel work large: a fixed count keeps adaptive execution from
    # merging all keys into a few tasks.
    parts = parts or points.sparkSession.sparkContext.defaultParallelism * 4
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in points.schema if f.name in keys)
    ranged = points.repartitionByRange(parts, *keys, "lon", "lat").sortWithinPartitions(*keys, "lon", "lat")
    return ranged.mapInPandas(_separable_sums(grid, kernel, keys), f"{schema}, {SUMS_SCHEMA}")


def kernel_field(points: DataFrame, keys: Sequence[str], grid: Grid, kernel: Kernel,
                 weight: str = "obs_weight", value: str = "value", parts: int | None = None,
                 frames: Frames | None = None) -> DataFrame:
    """Per ``keys`` (for example mode) and unmasked node: ``*keys, ix, iy, lon, lat, z,
    support, min_dist``. Masked nodes are absent. With ``frames``, one field per frame, with ``frame``
    after the keys.

    With ``kernel.reach`` unset every point counts at every node (the exact, separable method);
    with a reach, each point counts only at the nodes within it.
    """
    keys = list(keys)
    if frames is None:
        sums = _part_sums(merge_coincident(points, keys, weight, value), keys, grid, kernel, parts)
    else:
        span = [*keys, "first_frame", "last_frame"]
        merged = merge_coincident(frame_span(points, frames), span, weight, value)
        sums = each_frame(_part_sums(merged, span, grid, kernel, parts))
        keys.append("frame")
    sums = sums.groupBy(*keys, "ix", "iy").agg(
        F.sum("support").alias("support"), F.sum("_wsum").alias("_wsum"), F.min("_min_d2").alias("_min_d2"))
    unmasked = (F.col("support") >= F.lit(kernel.min_support)) & (
        F.sqrt("_min_d2") <= F.lit(kernel.max_dist))
    return sums.where(unmasked).select(
        *keys, "ix", "iy",
        grid.node_lon(F.col("ix")).alias("lon"),
        grid.node_lat(F.col("iy")).alias("lat"),
        (F.col("_wsum") / F.greatest(F.col("support"), F.lit(config.SUPPORT_FLOOR))).alias("z"),
        "support",
        F.sqrt("_min_d2").alias("min_dist"),
    )


def field_scale(spark: SparkSession, field: DataFrame, q: float,
                floors: dict[str, float] = config.SCALE_FLOOR, exact: bool = True,
                accuracy: int = 10_000) -> DataFrame:
    """Per mode: ``mode, n, zmax``, the ``q``-quantile of the finite, positive ``z`` of ``field``
    raised to the mode's floor, or the floor when there is none.

    The exact quantile interpolates at position ``q * (n - 1)``; its input is bounded by grid
    nodes times frames, whatever the number of readings. The approximate one returns a value
    within ``n / accuracy`` ranks.
    """
    vals = field.where(F.col("z").isNotNull() & ~F.isnan("z") & (F.col("z") > 0)
                       & (F.col("z") < F.lit(float("inf")))).select("mode", F.col("z").alias("v"))
    if exact:
        # Field values number at most nodes times frames per mode, whatever the readings, so one
        # task per mode can sort them; that reads the field once, where the bracketed method for
        # unbounded inputs (``stats.exact_quantile``) needs several passes.
        pos = F.lit(q) * (F.size("_s") - 1)
        lo, hi = F.floor(pos).cast("int"), F.ceil(pos).cast("int")
        a, b = F.get(F.col("_s"), lo), F.get(F.col("_s"), hi)
        agg = vals.groupBy("mode").agg(F.sort_array(F.collect_list("v")).alias("_s")).select(
            "mode", F.size("_s").cast("long").alias("n"),
            F.when(lo == hi, a).otherwise((hi - pos) * a + (pos - lo) * b).alias("_p"))
    else:
        agg = vals.groupBy("mode").agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("v", F.lit(q), F.lit(accuracy)).alias("_p"))
    modes = spark.createDataFrame([(m, float(f)) for m, f in floors.items()], "mode string, _floor double")
    return F.broadcast(modes).join(agg, "mode", "left").select(
        "mode",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        F.greatest(F.coalesce(F.col("_p"), F.col("_floor")), F.col("_floor")).alias("zmax"),
    )
