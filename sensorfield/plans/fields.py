"""Field analyses: observation points, trailing-window fields, series, peaks, scales, end state.

Everything is one lazy plan per result: frames come from arithmetic on the point times, fields
from sums over ordered ranges of points (``operators.field``), scales from a distributed quantile
joined back as a one-row-per-mode table. No loop over frames runs on the driver. Where a field
feeds both its scale and the result, it is stored once in the shared folder, so the kernel runs once.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorfield import config
from sensorfield.functions.time import ntz
from sensorfield.operators import baselines as bl
from sensorfield.operators import field as fo
from sensorfield.operators import series as ser
from sensorfield.operators.joins import attach_location
from sensorfield.session import cut_lineage

POINT_COLUMNS = ("source", "mode", "seq", "ts", "sensor_id", "lon", "lat", "cpm", "baseline",
                 "obs_weight", "value")


def _check_mode(mode: str) -> str:
    if mode not in config.MODES:
        raise ValueError(f"unknown field mode {mode!r}; expected one of {config.MODES}")
    return mode


def with_modes(df: DataFrame, deadband: float, weight: float) -> DataFrame:
    """Two rows per reading, one per mode, with ``mode``, ``obs_weight`` and ``value``.

    Raw: ``max(cpm, 0)``. Excess: ``max(cpm - baseline - deadband, 0)``.
    """
    raw = F.greatest(F.col("cpm"), F.lit(0.0))
    excess = F.greatest(F.col("cpm") - F.col("baseline") - F.lit(deadband), F.lit(0.0))
    modes = F.array(
        F.struct(F.lit("raw").alias("mode"), raw.alias("value")),
        F.struct(F.lit("excess").alias("mode"), excess.alias("value")),
    )
    return df.withColumn("_m", F.explode(modes)).select(
        "*", F.col("_m.mode").alias("mode"), F.lit(float(weight)).alias("obs_weight"),
        F.col("_m.value").alias("value")).drop("_m")


def observation_value(mobile: DataFrame, cutoff: datetime = config.MOBILE_CUTOFF,
                      deadband: float = config.MOBILE_DEADBAND,
                      weight: float = config.MOBILE_WEIGHT) -> DataFrame:
    """Each clean mobile reading in both modes: ``seq, sensor_id, mode, baseline, obs_weight,
    value``."""
    rows = mobile.select("seq", "sensor_id", "ts", "cpm")
    with_base = bl.with_pooled_fallback(rows, mobile, cutoff, bounded=True)
    return with_modes(with_base, deadband, weight).select(
        "seq", "sensor_id", "mode", "baseline", "obs_weight", "value")


def observation_points(mobile: DataFrame, static: DataFrame, sites: DataFrame,
                       width: timedelta = config.FIELD_BIN) -> DataFrame:
    """The field input: thinned static and mobile readings with positions, baselines, weights and
    values in both modes. Static rows take each clean site of their counter after thinning."""
    m = ser.thin_minmax(mobile.select("seq", "ts", "sensor_id", "lon", "lat", "cpm"), width)
    m = bl.with_pooled_fallback(m, mobile, config.MOBILE_CUTOFF, bounded=True)
    m = with_modes(m, config.MOBILE_DEADBAND, config.MOBILE_WEIGHT).withColumn("source", F.lit("mobile"))
    s = ser.thin_minmax(static.select("seq", "ts", "sensor_id", "cpm"), width)
    s = attach_location(s, sites)
    s = bl.with_pooled_fallback(s, static, config.STATIC_CUTOFF, bounded=False)
    s = with_modes(s, config.STATIC_DEADBAND, config.STATIC_WEIGHT).withColumn("source", F.lit("static"))
    return s.select(*POINT_COLUMNS).unionByName(m.select(*POINT_COLUMNS))


def mode_points(points: DataFrame, modes: Sequence[str]) -> DataFrame:
    """Points of the given modes; excess mode keeps only points with a positive value, so quiet
    sensors do not pull the estimate down."""
    modes = [_check_mode(m) for m in modes]
    keep = F.col("mode").isin(*modes) & ((F.col("mode") != "excess") | (F.col("value") > 0))
    return points.where(keep)


def field_frames(points: DataFrame, modes: Sequence[str], frames: fo.Frames = fo.Frames(),
                 grid: fo.Grid | None = None, kernel: fo.Kernel = fo.Kernel()) -> DataFrame:
    """The unclipped field of every mode and frame: ``mode, frame, frame_ts, ix, iy, lon, lat, z,
    support, min_dist``; masked nodes and empty frames are absent."""
    grid = grid or fo.Grid.over()
    field = fo.kernel_field(mode_points(points, modes), ["mode"], grid, kernel, frames=frames)
    return field.withColumn("frame_ts", frames.frame_ts(F.col("frame")))


def field_window(points: DataFrame, mode: str, end: datetime, window: timedelta,
                 grid: fo.Grid | None = None, kernel: fo.Kernel = fo.Kernel()) -> DataFrame:
    """The unclipped field of one mode over the trailing window ``(end - window, end]``."""
    grid = grid or fo.Grid.over()
    pts = ser.time_slice(mode_points(points, [mode]), end, window)
    return fo.kernel_field(pts, ["mode"], grid, kernel)


def clip_to_scale(field: DataFrame, scale: DataFrame) -> DataFrame:
    """Join each mode's ``zmax`` and add ``z_clipped = min(z, zmax)`` (null where z is null)."""
    return field.join(F.broadcast(scale.select("mode", "zmax")), "mode").withColumn(
        "z_clipped", F.when(F.col("z").isNotNull(), F.least(F.col("z"), F.col("zmax"))))


SERIES_COLUMNS = ("mode", "frame_ts", "ix", "iy", "lon", "lat", "z", "zmax", "z_clipped")


def field_series(spark: SparkSession, points: DataFrame, modes: Sequence[str] = config.MODES,
                 frames: fo.Frames = fo.Frames(), kernel: fo.Kernel = fo.Kernel(),
                 q: float = config.SERIES_QUANTILE, field: DataFrame | None = None) -> DataFrame:
    """Fields for every frame and mode, each mode clipped to one scale over all its frames.

    Pass ``field`` (from ``field_frames``) to reuse a stored unclipped field.
    """
    if field is None:
        field = cut_lineage(field_frames(points, modes, frames, kernel=kernel), spark, "field-frames")
    scale = fo.field_scale(spark, field, q, {m: config.SCALE_FLOOR[m] for m in modes})
    return clip_to_scale(field, scale).select(*SERIES_COLUMNS)


def field_snapshot(points: DataFrame, end: datetime, window: timedelta = config.FRAME_WINDOW,
                   mode: str = "excess", zmax: float = 50.0) -> DataFrame:
    """The field of one mode over one trailing window, clipped to ``[0, zmax]``."""
    field = field_window(points, mode, end, window)
    return field.select("ix", "iy", "lon", "lat", "z",
                        F.least(F.greatest(F.col("z"), F.lit(0.0)), F.lit(zmax)).alias("z_clipped"))


def field_peak(spark: SparkSession, points: DataFrame, mode: str = "excess",
               frames: fo.Frames = fo.Frames(), q: float = config.PEAK_QUANTILE,
               field: DataFrame | None = None) -> DataFrame:
    """Per node, the highest unclipped estimate over the frames where it is unmasked, clipped to
    a high quantile of those peaks."""
    field = field if field is not None else field_frames(points, [mode], frames)
    grid = fo.Grid.over()
    peak = cut_lineage(field.where(F.col("mode") == mode).groupBy("mode", "ix", "iy").agg(F.max("z").alias("z")),
                       spark, "field-peaks")
    scale = fo.field_scale(spark, peak, q, {mode: config.SCALE_FLOOR[mode]})
    return clip_to_scale(peak, scale).select(
        "ix", "iy", grid.node_lon(F.col("ix")).alias("lon"), grid.node_lat(F.col("iy")).alias("lat"),
        "z", "zmax", "z_clipped")


def field_end_state(spark: SparkSession, points: DataFrame, mode: str = "excess",
                    end: datetime = config.STUDY_END, window: timedelta = config.END_STATE_WINDOW,
                    q: float = config.SERIES_QUANTILE) -> DataFrame:
    """The field over the last hours of the study period, clipped to its own scale."""
    field = cut_lineage(field_window(points, mode, end, window), spark, "field-window")
    scale = fo.field_scale(spark, field, q, {mode: config.SCALE_FLOOR[mode]})
    return clip_to_scale(field, scale).select("ix", "iy", "lon", "lat", "z", "zmax", "z_clipped")


def field_max(points: DataFrame, mode: str = "raw", frames: fo.Frames = fo.Frames(),
              field: DataFrame | None = None) -> DataFrame:
    """Per node unmasked in some frame: the largest estimate and how many frames leave it
    unmasked."""
    field = field if field is not None else field_frames(points, [mode], frames)
    return field.where(F.col("mode") == mode).groupBy("ix", "iy").agg(
        F.max("z").alias("z_max"), F.count(F.lit(1)).cast("int").alias("n_frames"))


def field_scales(spark: SparkSession, points: DataFrame, modes: Sequence[str] = config.MODES,
                 frames: fo.Frames = fo.Frames(), q: float = config.SERIES_QUANTILE,
                 exact: bool = True, field: DataFrame | None = None) -> DataFrame:
    """Per mode: ``mode, n, zmax``, the colour scale of the mode's field series."""
    field = field if field is not None else field_frames(points, modes, frames)
    return fo.field_scale(spark, field, q, {m: config.SCALE_FLOOR[m] for m in modes}, exact=exact)


def field_series_dense(spark: SparkSession, points: DataFrame, mode: str = "excess",
                       frames: fo.Frames = fo.Frames(), q: float = config.SERIES_QUANTILE,
                       field: DataFrame | None = None) -> DataFrame:
    """Every frame and node of one mode's series, with null ``z`` where the estimate is masked.

    The frame-by-node calendar is generated from ``spark.range`` (its size is set by the
    parameters, not the data) and left-joined to the sparse field on ``(frame, ix, iy)``.
    """
    grid = fo.Grid.over()
    if field is None:
        field = cut_lineage(field_frames(points, [mode], frames), spark, "field-frames")
    field = field.where(F.col("mode") == mode)
    scale = fo.field_scale(spark, field, q, {mode: config.SCALE_FLOOR[mode]})
    n = grid.size
    dense = spark.range(frames.count * n).select(
        (F.col("id") / F.lit(n)).cast("int").alias("frame"),
        (F.col("id") % F.lit(n)).cast("int").alias("_node"),
    ).select("frame", (F.col("_node") % grid.nx).alias("ix"), (F.col("_node") / grid.nx).cast("int").alias("iy"))
    joined = dense.join(field.select("frame", "ix", "iy", "z"), ["frame", "ix", "iy"], "left")
    return joined.crossJoin(F.broadcast(scale.select("zmax"))).select(
        frames.frame_ts(F.col("frame")).alias("frame_ts"), "ix", "iy",
        grid.node_lon(F.col("ix")).alias("lon"), grid.node_lat(F.col("iy")).alias("lat"), "z",
        F.when(F.col("z").isNotNull(), F.least(F.col("z"), F.col("zmax"))).alias("z_clipped"),
    )


def mobile_window_points(mobile: DataFrame, end: datetime, window: timedelta) -> DataFrame:
    """Raw mobile readings of one trailing window as field points (weight 1, value max(cpm, 0))."""
    rows = mobile.where((F.col("ts") > ntz(end - window)) & (F.col("ts") <= ntz(end)))
    return rows.select("seq", "lon", "lat", F.lit(1.0).alias("obs_weight"),
                       F.greatest(F.col("cpm"), F.lit(0.0)).alias("value"), F.lit("raw").alias("mode"))
