"""inningcast: first-inning run prediction on Spark.

The library turns a landed pitch-by-pitch feed, a schedule feed and a few
reference tables into half-inning labels, per-game statistics, point-in-time
form features, validated classifiers and a ranked daily report.  Everything is
expressed with Spark DataFrames, SQL functions and MLlib so that the same code
runs on a laptop and on a cluster.

Subpackages:

* ``sources``   -- declared table schemas, JSON payload schemas, sinks.
* ``functions`` -- column expressions (event flags, names, decisions).
* ``operators`` -- reusable DataFrame -> DataFrame building blocks
  (deduplication, game lines, rolling frames, as-of joins, positions,
  metrics, audits).
* ``models``    -- MLlib training recipes (calibration, boosting rounds).
* ``plans``     -- the jobs: each takes ``(spark, root)`` where ``root`` is
  the folder holding the landed tables, and returns a DataFrame.
* ``streaming`` -- Structured Streaming versions of the ingest jobs.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
