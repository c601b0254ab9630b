"""Join helpers: size-checked broadcast and the reading-to-site join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count broadcast without further thought: small dimension tables such as watch
# lists, landmarks or one row per valid sensor id.
BROADCAST_ROWS = 100_000


def broadcast_when_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows, else leave it to Spark.

    The check reads at most ``max_rows + 1`` rows of ``df``. Beyond the bound the join falls back
    to Spark's own choice (a shuffle join, or a broadcast adaptive execution proves safe).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def attach_location(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Give each reading the position of each clean site of its sensor.

    A sensor with two sites yields two rows per reading and one without a site yields none. The
    site table grows with the number of counters, so Spark picks the join strategy from sizes.
    """
    return readings.join(sites.select("sensor_id", "lon", "lat"), "sensor_id")
