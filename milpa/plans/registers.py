"""The register table that every station rollup reads, built from all its sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milpa.functions.readings import clean_measures
from milpa.functions.time import utc_month
from milpa.operators.register_table import RegisterTable
from milpa.plans.live import run_live_ingest
from milpa.plans.reports import backfill_station_reports
from milpa.session import new_work_dir
from milpa.sources.tables import read_table
from milpa.streaming.live import appended_rows


def combined_registers(spark: SparkSession, folder: str) -> DataFrame:
    """Landed registers, then the report backfill's new rows, then the live feed's.

    ``source`` is 'table', 'report' or 'live'. Each step appends only keys that the
    table lacks by then. The result is written by UTC month and can be handed to any
    rollup in ``milpa.operators.stations``.
    """
    landed = read_table(spark, folder, "station_registers")
    reported = backfill_station_reports(spark, folder)
    live = appended_rows(spark, run_live_ingest(spark, folder, landed.unionByName(reported), outputs=["appended"]))
    parts = [rows.withColumn("source", F.lit(name))
             for rows, name in ((landed, "table"), (reported, "report"), (live, "live"))]
    combined = clean_measures(parts[0].unionByName(parts[1]).unionByName(parts[2]))
    path = new_work_dir(spark, "combined-registers")
    (combined.withColumn("month", utc_month("date_time")).repartition("month", F.pmod("station_id", F.lit(16)))
     .sortWithinPartitions("month", "station_id", "date_time").write.partitionBy("month").parquet(path))
    return spark.read.schema(combined.schema).parquet(path).select(*combined.columns)


def refresh_station_rollups(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly, daily and weekly rollups after the landed, the reported and the live readings have been loaded.

    The reported readings arrive twice, as report files do; the second time changes nothing.
    """
    readings = combined_registers(spark, folder)
    table = RegisterTable(spark, new_work_dir(spark, "register-table"))
    for source in ("table", "report", "live", "report"):
        table.append(readings.filter(F.col("source") == source))
    table.close()
    return table.rollups()
