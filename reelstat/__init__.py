"""reelstat: video-engagement analytics on Spark.

The package turns landed viewing events and daily per-video statistics into a
star schema (a media dimension, a visitor dimension and an engagement fact),
checks it, publishes it behind a quality gate and derives dashboard metrics.
Every job is a function from DataFrames (or storage paths) to DataFrames, so
Catalyst plans the work and the cluster runs it.

Subpackages:

- ``functions``: column expressions (event-time parsing, JSON fields, display text).
- ``sources``: table readers, the raw event store, snapshot store, stored API
  pages and responses, pull cursors.
- ``operators``: the star-schema model, metrics, quality checks, monitoring,
  approximate aggregates and merge helpers.
- ``plans``: composite jobs (star-schema build, gated refresh, dashboard,
  daily ingest, replays) and their ``(spark, tables_dir)`` entry functions.
- ``streaming``: Structured Streaming versions of the landing and maintenance jobs.
"""

__version__ = "0.1.0"
