"""Live-feed jobs over a table folder: parse, freshness, ingest, rejects, rollup."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from milpa.operators import live
from milpa.plans.stations import STATION_TABLE_SQL, station_table
from milpa.session import new_work_dir
from milpa.sources.tables import read_table, table_path
from milpa.streaming import live as streaming


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "station_messages")


def parse_live_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed live message with its status, reading time and measures."""
    return live.parse_messages(_messages(spark, folder))


def keep_newer_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that pass the per-station freshness rule in the streaming ingest."""
    return streaming.passing_rows(spark, run_live_ingest(spark, folder, outputs=["passing"]))


def station_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Per station: latest accepted reading time and latest poll with data."""
    return live.station_freshness(live.parse_messages(_messages(spark, folder)))


def ingest_batch(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Batch form of the live ingest over the whole landed message table."""
    return live.ingest_batch(_messages(spark, folder), station_table(spark, folder),
                             read_table(spark, folder, "station_registers"))


def run_live_ingest(spark: SparkSession, folder: str, registers: DataFrame | None = None,
                    outputs: Collection[str] = streaming.OUTPUTS) -> str:
    """Run the streaming ingest over all landed messages into a fresh work folder; return its output folder.

    ``registers`` is the table whose keys are taken, by default the landed one.
    ``outputs`` names what to write. For a feed that goes on, call ``start_ingest``
    with a checkpoint that is kept.
    """
    work = new_work_dir(spark, "live")
    if registers is None:
        registers = read_table(spark, folder, "station_registers")
    streaming.ingest_landed(spark, table_path(folder, "station_messages"), station_table(spark, folder), registers,
                            f"{work}/out", f"{work}/checkpoint", outputs=outputs)
    return f"{work}/out"


def ingest_live_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Register rows the streaming ingest appends from the landed messages."""
    return streaming.appended_rows(spark, run_live_ingest(spark, folder, outputs=["appended"]))


def rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages the streaming ingest refuses, one row per seq with its reason."""
    return streaming.rejected_rows(spark, run_live_ingest(spark, folder, outputs=["rejected"]))


def live_hourly_avg_temp(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly average temperature over the rows the streaming ingest appended."""
    return streaming.hourly_avg_temp(spark, run_live_ingest(spark, folder, outputs=["hourly"]))


# ---------------------------------------------------------------------------
# DuckDB statements of what the jobs above return, over views named after the tables.
# ---------------------------------------------------------------------------

def _reading_sql(key: str) -> str:
    value = f"json_extract_string(lect, '$.{key}')"
    return (f"CASE WHEN json_type(lect, '$.{key}') IS NULL THEN 0.0 "
            f"WHEN regexp_matches({value}, '^\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$') "
            f"THEN CAST(trim({value}) AS DOUBLE) END")


_FECHA = r"^(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2})$"


def _at_year_sql(year: str) -> str:
    parts = ", ".join(f"CAST(regexp_extract(fecha, '{_FECHA}', {i}) AS INTEGER)" for i in (2, 1, 3, 4))
    return (f"timezone('UTC', try_strptime(printf('%04d-%02d-%02d %02d:%02d', {year}, {parts}), "
            f"'%Y-%m-%d %H:%M'))")


PARSED_SQL = f"""
m AS (
  SELECT seq, station_id, received_at,
         body IS NOT NULL AND NOT coalesce(json_valid(body), false) AS bad_json,
         CASE WHEN json_valid(body) THEN json_extract(body, '$.lecturas') END AS lect,
         CASE WHEN json_valid(body) THEN json_extract_string(body, '$.fecha') END AS fecha
  FROM station_messages),
y AS (
  SELECT *, NOT coalesce(json_type(lect) = 'OBJECT' AND len(json_keys(lect)) > 0, false) AS empty,
         CASE WHEN regexp_matches(fecha, '{_FECHA}')
              THEN {_at_year_sql("year(timezone('UTC', received_at))")} END AS t1,
         CASE WHEN regexp_matches(fecha, '{_FECHA}')
              THEN {_at_year_sql("year(timezone('UTC', received_at)) - 1")} END AS t0
  FROM m),
v AS (
  SELECT seq, station_id, received_at, bad_json, empty,
         CASE WHEN t1 > received_at THEN t0 ELSE t1 END AS t,
         {", ".join(f"{_reading_sql(k)} AS {m}" for m, k in live.READING_KEYS.items())}
  FROM y),
s AS (
  SELECT *, CASE WHEN bad_json THEN 'unparseable' WHEN empty THEN 'empty'
                 WHEN t IS NULL THEN 'bad_time'
                 WHEN {" OR ".join(f"{m} IS NULL" for m in live.READING_KEYS)} THEN 'bad_reading'
                 ELSE 'ok' END AS status
  FROM v),
parsed AS (
  SELECT seq, station_id, received_at, status,
         CASE WHEN NOT bad_json AND NOT empty THEN t END AS date_time,
         {", ".join(f"CASE WHEN status = 'ok' THEN {m} END AS {m}" for m in live.READING_KEYS)}
  FROM s),
scanned AS (
  SELECT *, max(date_time) OVER (PARTITION BY station_id ORDER BY seq
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM parsed),
passing AS (
  SELECT * FROM scanned WHERE date_time IS NOT NULL AND (prior IS NULL OR date_time > prior))"""

PARSE_LIVE_MESSAGES_SQL = f"WITH {PARSED_SQL} SELECT {', '.join(live.PARSED_COLUMNS)} FROM parsed"

KEEP_NEWER_READINGS_SQL = f"WITH {PARSED_SQL} SELECT seq, station_id, date_time FROM passing"

STATION_FRESHNESS_SQL = f"""WITH {PARSED_SQL}
SELECT station_id, max(date_time) AS last_updated,
       max(CASE WHEN date_time IS NOT NULL THEN received_at END) AS last_checked
FROM parsed GROUP BY station_id HAVING max(date_time) IS NOT NULL"""

_ROUTED_SQL = f"""{PARSED_SQL},
{STATION_TABLE_SQL},
routed AS (
  SELECT p.*,
         CASE WHEN p.status = 'bad_reading' THEN 'bad_reading'
              WHEN p.station_id NOT IN (SELECT station_id FROM station_table) THEN 'unknown_station'
              WHEN EXISTS (SELECT 1 FROM station_registers r
                           WHERE r.station_id = p.station_id AND r.date_time = p.date_time)
                THEN 'duplicate_key' END AS reason
  FROM passing p)"""

INGEST_LIVE_MESSAGES_SQL = f"""WITH {_ROUTED_SQL}
SELECT station_id, date_time, {", ".join(live.READING_KEYS)} FROM routed WHERE reason IS NULL"""

REJECTED_MESSAGES_SQL = f"""WITH {_ROUTED_SQL}
SELECT seq, station_id, reason FROM routed WHERE reason IS NOT NULL
UNION
SELECT DISTINCT seq, station_id, status FROM parsed WHERE status IN ('unparseable', 'bad_time')"""

LIVE_HOURLY_AVG_TEMP_SQL = f"""WITH {_ROUTED_SQL}
SELECT station_id, timezone('UTC', time_bucket(INTERVAL '1 hour', timezone('UTC', date_time))) AS hour,
       avg(temperature) AS avg_temp, count(*) AS readings
FROM routed WHERE reason IS NULL GROUP BY 1, 2"""
