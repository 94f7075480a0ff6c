"""milpa: weather-station and satellite-imagery analytics on Spark.

The package is a set of ``DataFrame -> DataFrame`` functions grouped by subject:

* ``milpa.sources``   – readers for the landed tables, files and streams.
* ``milpa.functions`` – column expressions (time buckets, parsers, keys, tiers).
* ``milpa.operators`` – station rollups, report backfill, catalog, images,
  live feed, volume analysis and leaf-photo classification.
* ``milpa.plans``     – table maintenance: constraint checks, insert-if-absent
  merges, foreign keys and cascading deletes.
* ``milpa.streaming`` – the live feed as a Structured Streaming job.

Every function is lazy; nothing is collected to the driver except a few
scalar aggregates that steer a plan.
"""

__version__ = "0.1.0"
