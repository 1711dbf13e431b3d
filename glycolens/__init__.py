"""glycolens: Spark analytics for glucose-monitor and wearable telemetry.

The library decodes device messages, deduplicates and curates readings, joins
them to patient profiles and to meal and dose logs, scores vitals against
expected-value models, audits data quality, derives time-series features
(trends, insulin on board, carbs on board, fatigue) and finds adverse episodes,
in batch and in Structured Streaming.

Layout:

* ``sources``   -- table schemas and loaders, payload decoding and publishing,
  curated tables and state snapshots.
* ``functions`` -- column expressions: physiology formulas, clock features,
  hashing noise. Pure functions of Columns, no I/O.
* ``operators`` -- DataFrame in, DataFrame out jobs.
* ``plans``     -- whole jobs that load the named tables from a folder.
* ``streaming`` -- Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
