"""Report backfill jobs over a table folder."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milpa.operators import reports as rp
from milpa.operators.tables import append_refusals, merge_registers, read_if_exists
from milpa.schemas import REGISTERS, STATION_REPORTS
from milpa.session import new_work_dir
from milpa.sources.files import csv_report, report_file_rows
from milpa.sources.tables import read_table


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "station_reports"), read_table(spark, folder, "weather_stations")


def resolve_report_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Every report row with the station id its exact name resolves to."""
    reports, entries = _inputs(spark, folder)
    return rp.resolve_report_stations(reports, entries).select("file_name", "row_no", "estacion", "station_id")


def parse_report_times(spark: SparkSession, folder: str) -> DataFrame:
    """Report wall-clock times as UTC instants."""
    return rp.parse_report_times(read_table(spark, folder, "station_reports"))


def rejected_report_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows refused for an unknown station or an unreadable time."""
    reports, entries = _inputs(spark, folder)
    return rp.refused_rows(rp.checked_report_rows(reports, entries))


def backfill_station_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Append the landed reports to the register table, in a fresh folder beside the landed rows.

    Refused report rows are written next to it. Returns the rows appended.
    """
    reports, entries = _inputs(spark, folder)
    work = new_work_dir(spark, "registers")
    return backfill_into(spark, reports, entries, f"{work}/registers", f"{work}/rejected",
                         landed=read_table(spark, folder, "station_registers"))


def backfill_into(spark: SparkSession, reports: DataFrame, entries: DataFrame,
                  registers_path: str, rejects_path: str, landed: DataFrame | None = None,
                  carry: Sequence[str] = ()) -> DataFrame:
    """Append a report batch to the register table at ``registers_path``.

    ``landed`` holds further register rows whose keys are taken. The rows to add
    are first written to a fresh folder under the checkpoint root (cutting lineage
    and fixing the batch), then appended; refused rows go to ``rejects_path`` with
    their reason. Returns the rows appended, with the columns ``carry`` of the report
    row each comes from. Running it again with the same
    reports appends nothing to either table.
    """
    existing = read_if_exists(spark, registers_path)
    if existing is not None:
        existing = existing.select(*REGISTERS.fieldNames())
    if landed is not None:
        existing = landed if existing is None else landed.unionByName(existing)
    checked_path = new_work_dir(spark, "checked-reports")
    rp.checked_report_rows(reports, entries).write.parquet(checked_path)
    checked = spark.read.parquet(checked_path)
    rows = rp.backfill_rows(checked, existing, carry=carry)
    staged = new_work_dir(spark, "backfill")
    rows.write.parquet(staged)
    append_refusals(spark, rp.refused_rows(checked), rejects_path)
    batch = spark.read.schema(rows.schema).parquet(staged)
    merge_registers(spark, batch.select(*REGISTERS.fieldNames()), registers_path, ["date_time"])
    return batch


def backfill_files_into(spark: SparkSession, files: DataFrame, entries: DataFrame, registers_path: str,
                        rejects_path: str, landed: DataFrame | None = None,
                        decoder: Callable[[bytes], pd.DataFrame | None] = csv_report) -> DataFrame:
    """Append the rows of landed report files (``path``, ``content``) to the register table at ``registers_path``.

    Files are taken in path order. Refused rows go to ``rejects_path`` with their
    reason; a file without the report columns is refused whole, as ``bad_file``
    without a row number. Returns the rows appended with the ``path`` and ``row_no``
    they come from. A second run appends nothing.
    """
    staged = new_work_dir(spark, "report-rows")
    report_file_rows(files, decoder).write.parquet(staged)
    rows = spark.read.schema(STATION_REPORTS).parquet(staged)
    refused = rows.filter("row_no is null").select("file_name", "row_no", F.lit("bad_file").alias("reason"))
    append_refusals(spark, refused, rejects_path)
    added = backfill_into(spark, rows.filter("row_no is not null"), entries, registers_path, rejects_path, landed,
                          carry=["file_name", "row_no"])
    return added.withColumnRenamed("file_name", "path")


def report_file_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Append the landed report files to the register table, in a fresh folder beside the landed rows."""
    work = new_work_dir(spark, "registers")
    return backfill_files_into(spark, read_table(spark, folder, "report_files"),
                               read_table(spark, folder, "weather_stations"), f"{work}/registers", f"{work}/rejected",
                               landed=read_table(spark, folder, "station_registers"))


# ---------------------------------------------------------------------------
# DuckDB statements of what the jobs above return, over views named after the tables.
# ---------------------------------------------------------------------------

REPORT_TIME_SQL = r"""CASE
  WHEN regexp_matches(fecha, '^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}$')
    THEN timezone('America/Guatemala', try_strptime(fecha, '%Y-%m-%d %H:%M'))
  WHEN regexp_matches(fecha, '^\d{1,2}/\d{1,2}/\d{2} \d{1,2}:\d{1,2}$')
    THEN timezone('America/Guatemala', try_strptime(fecha, '%d/%m/%y %H:%M'))
  END"""

NAMES_SQL = """names AS (
  SELECT name, arg_max(station_id, entry_no) AS station_id
  FROM weather_stations WHERE name IS NOT NULL GROUP BY name)"""

PARSE_REPORT_TIMES_SQL = f"""
SELECT file_name, row_no, fecha, {REPORT_TIME_SQL} AS date_time FROM station_reports"""

RESOLVE_REPORT_STATIONS_SQL = f"""
WITH {NAMES_SQL}
SELECT r.file_name, r.row_no, r.estacion, n.station_id
FROM station_reports r LEFT JOIN names n ON r.estacion = n.name"""

REJECTED_REPORT_ROWS_SQL = f"""
WITH {NAMES_SQL},
t AS (SELECT r.file_name, r.row_no, n.station_id, {REPORT_TIME_SQL} AS date_time
      FROM station_reports r LEFT JOIN names n ON r.estacion = n.name)
SELECT file_name, row_no,
       CASE WHEN station_id IS NULL THEN 'unknown_station' ELSE 'bad_time' END AS reason
FROM t WHERE station_id IS NULL OR date_time IS NULL"""


def _cell_sql(cell: str) -> str:
    trimmed = f"regexp_replace({cell}, '^\\s+|\\s+$', '', 'g')"
    return (f"CASE WHEN regexp_matches({trimmed}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') "
            f"THEN CAST({trimmed} AS DOUBLE) END")


BACKFILL_STATION_REPORTS_SQL = f"""
WITH {NAMES_SQL},
t AS (
  SELECT r.file_name, r.row_no, n.station_id, {REPORT_TIME_SQL} AS date_time,
         {', '.join(f'{_cell_sql(c)} AS {m}' for c, m in rp.CELL_TO_MEASURE.items())}
  FROM station_reports r LEFT JOIN names n ON r.estacion = n.name),
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, date_time ORDER BY file_name, row_no) AS rn
  FROM t WHERE station_id IS NOT NULL AND date_time IS NOT NULL)
SELECT {', '.join(rp.REGISTER_COLUMNS)} FROM firsts f
WHERE rn = 1 AND NOT EXISTS (
  SELECT 1 FROM station_registers s WHERE s.station_id = f.station_id AND s.date_time = f.date_time)"""
