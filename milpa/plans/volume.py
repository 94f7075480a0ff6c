"""Volume-analysis jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from milpa.operators import volume as vol
from milpa.sources.tables import read_table, table_path

VOLUME_TABLES = [
    "weather_stations", "station_registers", "station_messages", "station_reports",
    "imagery_catalog", "image_responses", "image_archives", "image_store", "image_index",
    "leaf_photos",
]


def table_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and stored bytes of each landed table."""
    return vol.table_volume({name: read_table(spark, folder, name) for name in VOLUME_TABLES},
                            {name: table_path(folder, name) for name in VOLUME_TABLES})


def growth_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per UTC day of the register table with running totals of rows and bytes."""
    return vol.growth_curve(read_table(spark, folder, "station_registers"))


def growth_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line of cumulative register rows against the day iteration."""
    return vol.growth_regression(growth_curve(spark, folder))


def growth_fits(spark: SparkSession, folder: str) -> DataFrame:
    """The three growth lines: rows and bytes by day, rows by bytes."""
    return vol.growth_fits(growth_curve(spark, folder))


GROWTH_REGRESSION_SQL = """
WITH days AS (
  SELECT CAST(timezone('UTC', date_time) AS DATE) AS day, count(*) AS n
  FROM station_registers GROUP BY 1),
curve AS (
  SELECT row_number() OVER (ORDER BY day) - 1 AS iteration,
         sum(n) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_rows
  FROM days)
SELECT count(*) AS points,
       regr_slope(CAST(cumulative_rows AS DOUBLE), CAST(iteration AS DOUBLE)) AS slope,
       regr_intercept(CAST(cumulative_rows AS DOUBLE), CAST(iteration AS DOUBLE)) AS intercept
FROM curve"""
