"""Spark analytics for readings from networks of fixed and moving radiation counters.

The package is a set of lazy ``DataFrame -> DataFrame`` operators built from Spark's own
expressions, plus whole jobs that compose them:

- ``sources``: tolerant CSV ingestion from raw uploaded lines, and clean views of stored tables.
- ``operators``: filters, thinning, baselines, running sums, bands, cohorts, tracks and labels.
- ``plans``: whole analyses (timelines, drift, bands, map features, Gaussian fields) and writers.
- ``streaming``: the same work kept current as readings and uploads arrive.
"""
