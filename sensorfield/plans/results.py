"""Run every analysis, store each result table and a manifest of what was stored."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorfield import config
from sensorfield.operators import series as ser
from sensorfield.plans import analyses, fields
from sensorfield.session import lasting_path
from sensorfield.sources import tables as tb

TITLES = {
    "static_timeline": "Static counters: one-minute min/max timelines, log-safe",
    "static_bands": "Static counters: hourly mean with 95 % confidence band",
    "static_drift": "Static counters: drift from the pooled early level",
    "mobile_timeline": "Mobile units: thirty-second timelines without spikes",
    "mobile_drift": "Mobile units: drift from each unit's early level",
    "cohort_timelines": "Watch groups: thirty-second timelines, log-safe",
    "map_features": "Map: trajectories, hotspots, counter sites and landmarks",
    "field_series": "Fields: raw and excess estimates for every hourly frame",
    "field_peak": "Fields: highest excess estimate per node",
    "field_end_state": "Fields: excess estimate over the last four hours",
}

#: What is entered of a run: when it finished, and its tables.
MANIFEST = "finished long, name string, title string, path string, rows long"


def write_results(spark: SparkSession, mobile: DataFrame, static: DataFrame, sites: DataFrame,
                  landmarks: DataFrame, groups: DataFrame, out_dir: str) -> DataFrame:
    """Store the ten result tables below ``out_dir`` and return their manifest (``name, title, path, rows``).

    Each run writes to a folder of its own and enters its manifest last. The newest complete run holds the
    current results (``current_results``), so a rerun replaces earlier ones and a stopped run changes
    nothing. The points and the unclipped field of all frames are stored once and feed all field tables, and
    the thinned mobile readings feed both the timelines and the map.
    """
    run = f"{out_dir}/run-{uuid.uuid4().hex[:12]}"

    def store(name: str, table: DataFrame) -> DataFrame:
        table.write.parquet(f"{run}/{name}")
        return spark.read.parquet(f"{run}/{name}")

    points = store("observation_points", fields.observation_points(mobile, static, sites))
    field = store("field_frames", fields.field_frames(points, config.MODES))
    thinned = store("thinned_readings", ser.thin_minmax(mobile.drop("user_id"), config.MOBILE_TIMELINE_BIN))
    jobs = {
        "static_timeline": lambda: analyses.static_timeline(static),
        "static_bands": lambda: analyses.static_bands(static),
        "static_drift": lambda: analyses.static_drift(static),
        "mobile_timeline": lambda: analyses.mobile_timeline(mobile, thinned=thinned),
        "mobile_drift": lambda: analyses.mobile_drift(mobile),
        "cohort_timelines": lambda: analyses.cohort_timelines(mobile, groups),
        "map_features": lambda: analyses.map_features(mobile, sites, landmarks, thinned=thinned),
        "field_series": lambda: fields.field_series(spark, points, field=field),
        "field_peak": lambda: fields.field_peak(spark, points, field=field),
        "field_end_state": lambda: fields.field_end_state(spark, points),
    }
    entries = []
    for name, build in jobs.items():
        entries.append((time.time_ns(), name, TITLES[name], f"{run}/{name}", store(name, build()).count()))
    finished = max(entries)[0]
    manifest = spark.createDataFrame([(finished, *entry[1:]) for entry in entries], MANIFEST)
    # One file, so that the run is entered as a whole or not at all.
    manifest.coalesce(1).write.mode("append").parquet(f"{out_dir}/manifest")
    return current_results(spark, out_dir)


def current_results(spark: SparkSession, out_dir: str) -> DataFrame:
    """The manifest of the newest complete run below ``out_dir``: ``name, title, path, rows``."""
    manifest = spark.read.schema(MANIFEST).parquet(f"{out_dir}/manifest")
    newest = manifest.agg(F.max("finished").alias("finished"))
    return manifest.join(F.broadcast(newest), "finished").select("name", "title", "path", "rows")


def write_results_job(spark: SparkSession, root: str) -> DataFrame:
    """``write_results`` over the stored tables in ``root``, into the lasting results folder of ``root``."""
    return write_results(
        spark, tb.mobile_readings(spark, root), tb.static_readings(spark, root), tb.sensor_sites(spark, root),
        tb.landmarks(spark, root), tb.sensor_groups(spark, root), lasting_path(spark, "results", root))


