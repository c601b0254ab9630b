"""Binned statistics and high quantiles."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorfield import config
from sensorfield.functions.time import bin_start
from sensorfield.functions.values import is_finite


def confidence_band(df: DataFrame, width: timedelta = config.BAND_BIN,
                    z: float = config.BAND_Z) -> DataFrame:
    """Per sensor and non-empty epoch-aligned bin: ``n, mean, std, se, ci0, ci1``.

    ``std`` is the sample deviation, 0 for a one-row bin; ``se = std / sqrt(n)`` and the band is
    ``mean -+ z * se``. The aggregate combines map-side.
    """
    stats = df.groupBy("sensor_id", bin_start("ts", width).alias("bin_start")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("cpm").alias("mean"),
        F.coalesce(F.stddev_samp("cpm"), F.lit(0.0)).alias("std"),
    )
    se = F.col("std") / F.sqrt(F.col("n"))
    return stats.withColumn("se", se).withColumns({
        "ci0": F.col("mean") - F.lit(z) * F.col("se"),
        "ci1": F.col("mean") + F.lit(z) * F.col("se"),
    })


def positive_values(df: DataFrame, value: str) -> DataFrame:
    """The finite, positive values of one column, as ``v``."""
    return df.select(F.col(value).alias("v")).where(is_finite("v") & (F.col("v") > 0))


#: Values that one task may rank at the end of an exact quantile.
RANKED = 100_000


def exact_quantile(values: DataFrame, q: float, accuracy: int = 10_000, ranked: int = RANKED) -> tuple[int, float | None]:
    """``n`` and the linearly interpolated ``q``-quantile of ``v`` (position ``q * (n - 1)`` among the sorted
    values), null when there is none.

    A bracket around the wanted ranks narrows pass by pass: a mergeable sketch of the values inside it
    names two closer ones, and their exact ranks tell whether the wanted ones lie between them. A pass
    leaves a few ``1 / accuracy`` of the values, so few passes do for any number. Once at most ``ranked``
    distinct values are left, these are ranked exactly; repeated values count as one.
    """
    n = values.count()
    if not n:
        return 0, None
    position = q * (n - 1)
    wanted = (math.floor(position), math.ceil(position))
    low, high, below, inside = None, None, 0, n
    bracket = values
    while inside > ranked:
        delta = 4 * max(1.0, inside / accuracy) / inside
        probes = [min(1.0, max(0.0, (rank - below) / inside + side)) for rank, side in zip(wanted, (-delta, delta))]
        a, b = bracket.agg(F.percentile_approx("v", F.array(*map(F.lit, probes)), F.lit(accuracy))).first()[0]
        before, upto = bracket.agg(F.count_if(F.col("v") < a), F.count_if(F.col("v") <= b)).first()
        # Where the sketch missed a rank, that side of the bracket stays.
        new_low, new_below = (a, below + before) if below + before <= wanted[0] else (low, below)
        new_high, new_upto = (b, below + upto) if below + upto > wanted[1] else (high, below + inside)
        if new_upto - new_below > inside / 2:
            break  # few distinct values hold most rows, so counting each of them is small work
        low, high, below, inside = new_low, new_high, new_below, new_upto - new_below
        bracket = values
        if low is not None:
            bracket = bracket.where(F.col("v") >= low)
        if high is not None:
            bracket = bracket.where(F.col("v") <= high)
    ends = F.sum("_c").over(Window.orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)) + below
    counted = bracket.groupBy("v").agg(F.count(F.lit(1)).alias("_c")).withColumn("_end", ends)
    first, last = counted.agg(*(F.min(F.when(F.col("_end") > rank, F.col("v"))) for rank in wanted)).first()
    share = position - wanted[0]
    return n, first if share == 0 else (1 - share) * first + share * last


def positive_quantile(df: DataFrame, value: str = "cpm", q: float = config.SERIES_QUANTILE,
                      floor: float = config.SCALE_FLOOR["excess"]) -> DataFrame:
    """One row: ``n`` (finite, positive values of ``value``) and ``value``, their ``q``-quantile,
    at least ``floor``."""
    n, found = exact_quantile(positive_values(df, value), q)
    return df.sparkSession.createDataFrame([(n, floor if found is None else max(found, floor))], "n long, value double")
