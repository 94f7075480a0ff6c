"""Data-quality jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from milpa.operators import quality
from milpa.operators.stations import registers_in_range
from milpa.sources.tables import read_table


def register_gaps(spark: SparkSession, folder: str, min_gap_minutes: int = 15) -> DataFrame:
    """Gaps between consecutive register readings of each station (outages)."""
    return quality.register_gaps(read_table(spark, folder, "station_registers"), min_gap_minutes)


def daily_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and UTC day: readings, filled 15-minute slots, off-grid readings, coverage."""
    return quality.daily_coverage(read_table(spark, folder, "station_registers"))


def register_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Readings over three standard deviations off their station's mean for the hour of day."""
    return quality.register_anomalies(read_table(spark, folder, "station_registers"))


def temperature_humidity_correlation(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """How air temperature and relative humidity move together at each station."""
    rows = registers_in_range(read_table(spark, folder, "station_registers"), start, end, order=None)
    return quality.temperature_humidity_correlation(rows)


REGISTER_GAPS_SQL = """
WITH t AS (SELECT DISTINCT station_id, date_time FROM station_registers WHERE date_time IS NOT NULL),
p AS (SELECT station_id, date_time,
             lag(date_time) OVER (PARTITION BY station_id ORDER BY date_time) AS prev FROM t)
SELECT station_id, prev AS gap_start, date_time AS gap_end,
       (epoch_us(date_time) - epoch_us(prev)) / 60000000.0 AS gap_minutes,
       (epoch_us(date_time) - 1) // 900000000 - epoch_us(prev) // 900000000 AS missed_readings
FROM p WHERE prev IS NOT NULL AND (epoch_us(date_time) - epoch_us(prev)) / 60000000.0 > 15"""

DAILY_COVERAGE_SQL = """
SELECT timezone('UTC', time_bucket(INTERVAL '1 day', timezone('UTC', date_time))) AS day, station_id,
       count(*) AS readings,
       count(DISTINCT CASE WHEN epoch_us(date_time) % 900000000 = 0 THEN date_time END) AS grid_slots,
       CAST(sum(CASE WHEN epoch_us(date_time) % 900000000 <> 0 THEN 1 ELSE 0 END) AS BIGINT) AS off_grid,
       count(DISTINCT CASE WHEN epoch_us(date_time) % 900000000 = 0 THEN date_time END) / 96.0 AS coverage
FROM station_registers GROUP BY 1, 2"""


TEMPERATURE_HUMIDITY_CORRELATION_SQL = """
SELECT station_id, count(*) AS readings,
       CASE WHEN min(temperature) < max(temperature) AND min(relative_humidity) < max(relative_humidity)
            THEN corr(temperature, relative_humidity) END AS correlation
FROM station_registers
WHERE NOT isnan(temperature) AND NOT isnan(relative_humidity)
GROUP BY station_id"""
