"""Per-sensor running sums, ranks and previous rows that do not put a whole sensor in one task.

A plain ``Window.partitionBy("sensor_id")`` sorts every row of a sensor in one task, and one busy
sensor can hold a large share of all rows. These operators cut each sensor's series into time
pieces of a fixed length (``config.SERIES_PIECE``):

1. inside a piece, a window ordered by ``(ts, seq)`` gives the local running value;
2. a pre-aggregated table with one row per sensor and piece gives each piece's total (or last
   row), and a window over that small table gives what all earlier pieces carry forward;
3. a join on ``(sensor, piece)`` adds the carry to every row.

The number of pieces per sensor is bounded by the span of its data divided by the piece length,
not by its row count, and each task sorts one piece, so the work spreads with the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorfield import config
from sensorfield.functions.time import bin_index

PIECE = "_piece"
ORDER = ("ts", "seq")


def _with_piece(df: DataFrame, piece: timedelta, ts: str = "ts") -> DataFrame:
    return df.withColumn(PIECE, bin_index(ts, piece))


def running_sum(df: DataFrame, value: str, out: str, keys: Sequence[str] = ("sensor_id",),
                order: Sequence[str] = ORDER, piece: timedelta = config.SERIES_PIECE) -> DataFrame:
    """Add ``out``: the sum of ``value`` over this row and all earlier rows of its key.

    Rows are ordered by ``order`` (the first column must be the event time). Null values do not
    add; a key whose values are all null gets null.
    """
    return running_sums(df, {out: value}, keys, order, piece)


def running_sums(df: DataFrame, sums: dict[str, str], keys: Sequence[str] = ("sensor_id",),
                 order: Sequence[str] = ORDER, piece: timedelta = config.SERIES_PIECE) -> DataFrame:
    """``running_sum`` of several columns at once; ``sums`` maps each new column to the one it adds up."""
    keys = list(keys)
    d = _with_piece(df, piece, order[0])
    inside = Window.partitionBy(*keys, PIECE).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = d.withColumns({f"_local_{out}": F.sum(value).over(inside) for out, value in sums.items()})
    totals = d.groupBy(*keys, PIECE).agg(*(F.sum(value).alias(f"_total_{out}") for out, value in sums.items()))
    earlier = Window.partitionBy(*keys).orderBy(PIECE).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*keys, PIECE, *(F.sum(f"_total_{out}").over(earlier).alias(f"_carry_{out}") for out in sums))
    return (
        local.join(carry, [*keys, PIECE])
        .withColumns({out: F.coalesce(F.col(f"_carry_{out}"), F.lit(0.0)) + F.col(f"_local_{out}") for out in sums})
        .drop(PIECE, *(f"{part}_{out}" for part in ("_local", "_carry") for out in sums))
    )


def running_level(df: DataFrame, step: str, out: str, keys: Sequence[str] = ("sensor_id",),
                  order: Sequence[str] = ORDER, piece: timedelta = config.SERIES_PIECE) -> DataFrame:
    """Add ``out``: a level that starts at 0, changes by ``step`` at each row and never falls below 0.

    Over a run of rows the level ``x`` before it becomes ``max(a, x + b)``: ``b`` is the run's sum
    and ``a`` its last level when it starts at 0. Such functions combine in any order, so each piece
    gives one of them and only these are followed along a key.
    """
    keys = list(keys)
    so_far = (Window.unboundedPreceding, Window.currentRow)
    inside = Window.partitionBy(*keys, PIECE).orderBy(*order).rowsBetween(*so_far)
    summed = _with_piece(df, piece, order[0]).withColumn("_sum", F.sum(step).over(inside))
    local = summed.withColumn("_own", F.col("_sum") - F.least(F.min("_sum").over(inside), F.lit(0.0)))
    ends = local.groupBy(*keys, PIECE).agg(F.max_by(F.struct("_sum", "_own"), F.struct(*order)).alias("_end"))
    along = Window.partitionBy(*keys).orderBy(PIECE)
    ends = ends.withColumn("_total", F.sum("_end._sum").over(along.rowsBetween(*so_far)))
    ends = ends.withColumn("_level", F.col("_total") + F.greatest(
        F.max(F.col("_end._own") - F.col("_total")).over(along.rowsBetween(*so_far)), F.lit(0.0)))
    carry = ends.select(*keys, PIECE, F.coalesce(F.lag("_level").over(along), F.lit(0.0)).alias("_carry"))
    return (
        local.join(carry, [*keys, PIECE])
        .withColumn(out, F.greatest(F.col("_own"), F.col("_carry") + F.col("_sum")))
        .drop(PIECE, "_sum", "_own", "_carry")
    )


def running_rank(df: DataFrame, out: str, keys: Sequence[str] = ("sensor_id",),
                 order: Sequence[str] = ORDER, piece: timedelta = config.SERIES_PIECE) -> DataFrame:
    """Add ``out``: the 1-based position of the row within its key, ordered by ``order``."""
    keys = list(keys)
    d = _with_piece(df, piece, order[0])
    inside = Window.partitionBy(*keys, PIECE).orderBy(*order)
    local = d.withColumn("_local", F.row_number().over(inside))
    totals = d.groupBy(*keys, PIECE).agg(F.count(F.lit(1)).alias("_total"))
    earlier = Window.partitionBy(*keys).orderBy(PIECE).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*keys, PIECE, F.sum("_total").over(earlier).alias("_carry"))
    return (
        local.join(carry, [*keys, PIECE])
        .withColumn(out, (F.coalesce(F.col("_carry"), F.lit(0)) + F.col("_local")).cast("long"))
        .drop(PIECE, "_local", "_carry")
    )


def with_previous(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ("sensor_id",),
                  order: Sequence[str] = ORDER, piece: timedelta = config.SERIES_PIECE) -> DataFrame:
    """Add ``_prev``: a struct of ``columns`` from the row just before, null for a key's first row.

    Also adds ``_first``: true for the key's first row.
    """
    keys, columns = list(keys), list(columns)
    d = _with_piece(df, piece, order[0])
    inside = Window.partitionBy(*keys, PIECE).orderBy(*order)
    local = d.withColumns({
        "_lag": F.lag(F.struct(*columns)).over(inside),
        "_rn": F.row_number().over(inside),
    })
    last = d.groupBy(*keys, PIECE).agg(
        F.max_by(F.struct(*columns), F.struct(*order)).alias("_last"))
    before = Window.partitionBy(*keys).orderBy(PIECE)
    carry = last.select(*keys, PIECE, F.lag("_last").over(before).alias("_carry"))
    first_in_piece = F.col("_rn") == 1
    return (
        local.join(carry, [*keys, PIECE])
        .withColumns({
            "_prev": F.when(first_in_piece, F.col("_carry")).otherwise(F.col("_lag")),
            "_first": first_in_piece & F.col("_carry").isNull(),
        })
        .drop(PIECE, "_lag", "_rn", "_carry")
    )


def ordered_array(df: DataFrame, item: Column, out: str, keys: Sequence[str] = ("sensor_id",),
                  piece: timedelta = config.SERIES_PIECE, ts: str = "ts") -> DataFrame:
    """One row per key with ``out``, the key's items sorted ascending, gathered piece by piece.

    ``item`` must be a struct whose leading fields give the order. Each piece is sorted in its
    own task; the key's final row concatenates the already sorted pieces in piece order.
    """
    keys = list(keys)
    d = _with_piece(df, piece, ts)
    per_piece = d.groupBy(*keys, PIECE).agg(F.array_sort(F.collect_list(item)).alias("_items"))
    return per_piece.groupBy(*keys).agg(
        F.flatten(
            F.transform(F.array_sort(F.collect_list(F.struct(PIECE, "_items"))), lambda x: x["_items"])
        ).alias(out)
    )
