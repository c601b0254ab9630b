"""Background levels and running drift from them (CUSUM).

Four baseline policies look alike but differ (see the README). All are means over rows, not over
sensor means, all use a strict cutoff, and all are computed before any thinning.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorfield import config
from sensorfield.functions.time import ntz
from sensorfield.operators.pieces import running_sum


def usable(c: Column) -> Column:
    """A baseline that can be used: present, finite and not exactly zero."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))) & (c != 0)


def sensor_baseline(df: DataFrame, cutoff: datetime = config.MOBILE_CUTOFF) -> DataFrame:
    """Per sensor with rows before ``cutoff``: ``sensor_id, n, baseline`` (their mean reading)."""
    return (
        df.where(F.col("ts") < ntz(cutoff))
        .groupBy("sensor_id")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("cpm").alias("baseline"))
    )


def pooled_baseline(df: DataFrame, cutoff: datetime = config.MOBILE_CUTOFF) -> DataFrame:
    """One row: ``baseline``, the mean of all rows before ``cutoff``, or of all rows if none is
    that early (``early`` tells which); null when there are no rows."""
    early_mean = F.avg(F.when(F.col("ts") < ntz(cutoff), F.col("cpm")))
    return df.agg(early_mean.alias("_early"), F.avg("cpm").alias("_all")).select(
        F.coalesce("_early", "_all").alias("baseline"),
        F.col("_early").isNotNull().alias("early"),
    )


def sensor_sums(df: DataFrame, cutoff: datetime) -> DataFrame:
    """Per sensor, sum and count of its readings before ``cutoff`` and of all its readings:
    ``sensor_id, early_sum, early_n, all_sum, all_n``.

    The row leaves through a generator, which keeps all its columns together. So Spark sees one and the
    same aggregate wherever the sums are used, and runs it once for all uses in a plan.
    """
    early = F.when(F.col("ts") < ntz(cutoff), F.col("cpm"))
    sums = df.groupBy("sensor_id").agg(
        F.sum(early).alias("early_sum"), F.count(early).alias("early_n"),
        F.sum("cpm").alias("all_sum"), F.count("cpm").alias("all_n"))
    return sums.select(F.inline(F.array(F.struct("*"))))


def with_pooled_fallback(df: DataFrame, clean: DataFrame, cutoff: datetime, bounded: bool = False) -> DataFrame:
    """Add ``baseline``: the sensor's mean before ``cutoff``, or where it is absent or zero the mean of
    all sensors' rows before ``cutoff``, else of all rows. Reads ``clean`` once for both."""
    sums = sensor_sums(clean, cutoff)
    own = sums.where("early_n > 0").select("sensor_id", (F.col("early_sum") / F.col("early_n")).alias("baseline"))
    total = sums.agg(*(F.sum(c).alias(c) for c in ("early_sum", "early_n", "all_sum", "all_n")))
    pooled = total.select(F.when(F.col("early_n") > 0, F.col("early_sum") / F.col("early_n")).when(
        F.col("all_n") > 0, F.col("all_sum") / F.col("all_n")).alias("baseline"))
    return attach_baseline(df, own, pooled, bounded=bounded)


def early_pooled_mean(df: DataFrame, cutoff: datetime) -> DataFrame:
    """One row: ``baseline``, the mean of all rows before ``cutoff``, null when none is early."""
    return df.agg(F.avg(F.when(F.col("ts") < ntz(cutoff), F.col("cpm"))).alias("baseline"))


def attach_baseline(df: DataFrame, baselines: DataFrame, fallback: float | DataFrame,
                    bounded: bool = False) -> DataFrame:
    """Add ``baseline`` from ``baselines`` (``sensor_id, baseline``), using ``fallback`` where a
    sensor has none or its value is unusable.

    ``fallback`` is a constant or a one-row table with a ``baseline`` column. Set ``bounded`` when
    the baseline table is known to be small (for example one row per valid mobile id, at most
    50,000), which broadcasts it; otherwise Spark chooses the join from measured sizes.
    """
    b = baselines.select("sensor_id", F.col("baseline").alias("_own"))
    joined = df.join(F.broadcast(b) if bounded else b, "sensor_id", "left")
    if isinstance(fallback, DataFrame):
        one = F.broadcast(fallback.select(F.col("baseline").alias("_fallback")))
        joined = joined.crossJoin(one)
        fb = F.col("_fallback")
    else:
        fb = F.lit(float(fallback))
    return (
        joined.withColumn("baseline", F.when(usable(F.col("_own")), F.col("_own")).otherwise(fb))
        .drop("_own", "_fallback")
    )


def mobile_baselines(clean: DataFrame, cutoff: datetime = config.MOBILE_CUTOFF) -> DataFrame:
    """Per-sensor mobile baselines from unthinned clean rows."""
    return sensor_baseline(clean, cutoff).select("sensor_id", "baseline")


def with_mobile_baseline(rows: DataFrame, clean: DataFrame, cutoff: datetime = config.MOBILE_CUTOFF,
                         fallback: float = config.MOBILE_FALLBACK) -> DataFrame:
    """Attach mobile baselines computed from ``clean`` to ``rows`` (constant fallback).

    Mobile ids are limited to the fleet's range, so the baseline table is bounded and broadcast.
    """
    return attach_baseline(rows, mobile_baselines(clean, cutoff), fallback, bounded=True)


def cusum(df: DataFrame, out: str = "cusum") -> DataFrame:
    """Add the running sum of ``cpm - baseline`` per sensor, ordered by ``(ts, seq)``.

    A plain signed sum with no reset, slack or alarm. A null baseline gives null sums.
    """
    d = df.withColumn("_dev", F.col("cpm") - F.col("baseline"))
    return running_sum(d, "_dev", out).drop("_dev")


def cusum_per_sensor(clean: DataFrame, cutoff: datetime = config.MOBILE_CUTOFF,
                     fallback: float = config.MOBILE_FALLBACK) -> DataFrame:
    """Each mobile reading's drift from its own sensor's early background level."""
    rows = clean.select("seq", "sensor_id", "ts", "cpm")
    return cusum(with_mobile_baseline(rows, clean, cutoff, fallback)).select(
        "seq", "sensor_id", "ts", "cpm", "baseline", "cusum")


def cusum_pooled(clean: DataFrame, cutoff: datetime = config.STATIC_CUTOFF) -> DataFrame:
    """Each reading's drift from one level pooled over all sensors' rows before ``cutoff``.

    There is no fallback: with no early row, baseline and cusum are null.
    """
    pooled = F.broadcast(early_pooled_mean(clean, cutoff))
    rows = clean.select("seq", "sensor_id", "ts", "cpm").crossJoin(pooled)
    return cusum(rows).select("seq", "sensor_id", "ts", "cpm", "baseline", "cusum")
