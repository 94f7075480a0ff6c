"""Station routes and register scripts as jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from milpa.operators import stations as st
from milpa.operators.tables import append_refusals, append_new_rows, read_if_exists
from milpa.schemas import REGISTERS, STATIONS
from milpa.session import new_work_dir
from milpa.sources.tables import read_table


def _registers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "station_registers")


def station_table(spark: SparkSession, folder: str) -> DataFrame:
    """The station table built from the landed station list."""
    return st.station_table(read_table(spark, folder, "weather_stations"))


def station_lookup(spark: SparkSession, folder: str, station_id: int | None = None) -> DataFrame:
    """One stored station by id, or all stations."""
    return st.station_lookup(station_table(spark, folder), station_id)


def rejected_station_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Station-list entries the station load refuses or drops."""
    return st.rejected_station_entries(read_table(spark, folder, "weather_stations"))


def registers_in_range(spark: SparkSession, folder: str, start=None, end=None,
                       station_id: int | None = None) -> DataFrame:
    """Raw register rows in an inclusive time range (open when a bound is None)."""
    return st.registers_in_range(_registers(spark, folder), start, end, station_id)


def daily_avg_temp_precip(spark: SparkSession, folder: str, start=None, end=None,
                          station_id: int | None = None) -> DataFrame:
    """Per station and UTC day: mean temperature and total precipitation."""
    return st.daily_avg_temp_precip(_registers(spark, folder), start, end, station_id)


def hourly_avg_temp_last_day(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Hourly means from one day before ``as_of`` (default: the current time) onward."""
    return st.hourly_avg_temp_last_day(_registers(spark, folder), as_of)


def daily_extremes(spark: SparkSession, folder: str, start=None, end=None,
                   station_id: int | None = None) -> DataFrame:
    """Per station and UTC day: highest/lowest temperature, highest wind speed, lowest radiation."""
    return st.daily_extremes(_registers(spark, folder), start, end, station_id)


def weekly_precipitation(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Per station and Monday-aligned UTC week: total precipitation."""
    return st.weekly_precipitation(_registers(spark, folder), start, end)


def hourly_station_comparison(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Per station and UTC hour: mean temperature, for comparing stations."""
    return st.hourly_station_comparison(_registers(spark, folder), start, end)


def hourly_heat_index(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Per station and UTC hour: mean of the stored heat index."""
    return st.hourly_heat_index(_registers(spark, folder), start, end)


def last_values(spark: SparkSession, folder: str) -> DataFrame:
    """Per station: temperature, wind speed and precipitation of its newest row."""
    return st.last_values(_registers(spark, folder))


def last_registers(spark: SparkSession, folder: str) -> DataFrame:
    """Per station: newest register time with that row's temperature, wind and precipitation."""
    return st.last_registers(_registers(spark, folder))


# ---------------------------------------------------------------------------
# DuckDB statements of what the jobs above return with default
# parameters, over views named after the landed tables.
# ---------------------------------------------------------------------------

CLEAN_REGISTERS_SQL = """
clean AS (
  SELECT station_id, date_time,
    CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
    CASE WHEN isnan(radiation) THEN NULL ELSE radiation END AS radiation,
    CASE WHEN isnan(relative_humidity) THEN NULL ELSE relative_humidity END AS relative_humidity,
    CASE WHEN isnan(precipitation) THEN NULL ELSE precipitation END AS precipitation,
    CASE WHEN isnan(wind_speed) THEN NULL ELSE wind_speed END AS wind_speed,
    CASE WHEN isnan(wetness) THEN NULL ELSE wetness END AS wetness,
    CASE WHEN isnan(wind_direction) THEN NULL ELSE wind_direction END AS wind_direction,
    CASE WHEN isnan(heat_index) THEN NULL ELSE heat_index END AS heat_index
  FROM station_registers)"""


def _bucket_sql(width: str) -> str:
    return f"timezone('UTC', time_bucket(INTERVAL '{width}', timezone('UTC', date_time)))"


STATION_TABLE_SQL = """
accepted AS (
  SELECT * FROM weather_stations
  WHERE station_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND altitude IS NOT NULL
    AND coalesce(length(name), 0) <= 256 AND coalesce(length(stratum), 0) <= 256),
station_table AS (
  SELECT station_id, name, latitude, longitude, CAST(trunc(altitude) AS INTEGER) AS altitude, stratum
  FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY entry_no) AS rn FROM accepted)
  WHERE rn = 1)"""

STATION_LOOKUP_SQL = f"WITH {STATION_TABLE_SQL} SELECT * FROM station_table"

REJECTED_STATION_ENTRIES_SQL = f"""
WITH {STATION_TABLE_SQL},
firsts AS (SELECT station_id, min(entry_no) AS first_no FROM accepted GROUP BY station_id)
SELECT w.entry_no, w.station_id,
  CASE WHEN w.station_id IS NULL OR w.latitude IS NULL OR w.longitude IS NULL OR w.altitude IS NULL
         THEN 'null_field'
       WHEN coalesce(length(w.name), 0) > 256 OR coalesce(length(w.stratum), 0) > 256 THEN 'too_long'
       ELSE 'duplicate_id' END AS reason
FROM weather_stations w LEFT JOIN firsts f ON w.station_id = f.station_id
WHERE f.first_no IS NULL OR w.entry_no <> f.first_no"""

REGISTERS_IN_RANGE_SQL = f"WITH {CLEAN_REGISTERS_SQL} SELECT * FROM clean ORDER BY date_time, station_id"

DAILY_AVG_TEMP_PRECIP_SQL = f"""
WITH {CLEAN_REGISTERS_SQL}
SELECT {_bucket_sql('1 day')} AS day, station_id, avg(temperature) AS avg_temp,
       sum(precipitation) AS total_precip
FROM clean GROUP BY 1, 2 ORDER BY 1, 2"""

HOURLY_AVG_TEMP_LAST_DAY_SQL = f"""
WITH {CLEAN_REGISTERS_SQL}
SELECT {_bucket_sql('1 hour')} AS bucket, station_id, avg(temperature) AS avg_temp
FROM clean
WHERE date_time >= now() - INTERVAL 24 HOURS
GROUP BY 1, 2 ORDER BY 1 DESC, 2"""

DAILY_EXTREMES_SQL = f"""
WITH {CLEAN_REGISTERS_SQL}
SELECT {_bucket_sql('1 day')} AS day, station_id, max(temperature) AS max_temp,
       min(temperature) AS min_temp, max(wind_speed) AS max_wind_speed,
       min(radiation) AS min_radiation
FROM clean GROUP BY 1, 2 ORDER BY 1, 2"""

WEEKLY_PRECIPITATION_SQL = f"""
WITH {CLEAN_REGISTERS_SQL}
SELECT {_bucket_sql('7 days')} AS week, station_id, sum(precipitation) AS total_precip
FROM clean GROUP BY 1, 2 ORDER BY 1, 2"""

HOURLY_STATION_COMPARISON_SQL = f"""
WITH {CLEAN_REGISTERS_SQL}
SELECT station_id, avg(temperature) AS avg_temp, {_bucket_sql('1 hour')} AS hour
FROM clean GROUP BY station_id, hour ORDER BY hour, station_id"""

HOURLY_HEAT_INDEX_SQL = f"""
WITH {CLEAN_REGISTERS_SQL}
SELECT {_bucket_sql('1 hour')} AS hour, station_id, avg(heat_index) AS avg_heat_index
FROM clean GROUP BY 1, 2 ORDER BY 1, 2"""

LAST_VALUES_SQL = f"""
WITH {CLEAN_REGISTERS_SQL},
newest AS (
  SELECT station_id,
         arg_max({{'t': temperature, 'w': wind_speed, 'p': precipitation}}, date_time) AS n,
         max(date_time) AS date_time
  FROM clean GROUP BY station_id)
SELECT station_id, n.t AS last_temp, n.w AS last_wind_speed, n.p AS last_precip FROM newest"""

LAST_REGISTERS_SQL = f"""
WITH {CLEAN_REGISTERS_SQL},
newest AS (
  SELECT station_id,
         arg_max({{'t': temperature, 'w': wind_speed, 'p': precipitation}}, date_time) AS n,
         max(date_time) AS date_time
  FROM clean GROUP BY station_id)
SELECT station_id, n.t AS last_temp, n.w AS last_wind_speed, n.p AS last_precip, date_time
FROM newest"""


def load_stations_into(spark: SparkSession, entries: DataFrame, table_path: str,
                       rejects_path: str) -> DataFrame:
    """Load station-list entries into the station table at ``table_path``.

    Entries failing the not-null or 256-character checks, and later entries of
    an already kept station_id, go to ``rejects_path`` with their reason. Only
    station ids the table lacks are appended, so a second load adds nothing.
    Returns the station table after the load.
    """
    append_refusals(spark, st.rejected_station_entries(entries), rejects_path)
    append_new_rows(spark, st.station_table(entries), table_path, ["station_id"], ["station_id"],
                    schema=STATIONS)
    return spark.read.schema(STATIONS).parquet(table_path)


def load_station_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Build the station table from empty in a fresh folder and return it."""
    work = new_work_dir(spark, "stations")
    return load_stations_into(spark, read_table(spark, folder, "weather_stations"),
                              f"{work}/stations", f"{work}/rejected_stations")


def load_station_lists_into(spark: SparkSession, files: DataFrame, table_path: str, rejects_path: str) -> DataFrame:
    """Load station-list files into the station table at ``table_path`` and return it.

    Refused files and entries go to ``rejects_path``. Only station ids the table
    lacks are appended, so loading the same files again changes nothing.
    """
    entries = st.station_list_entries(files)
    append_refusals(spark, st.refused_list_entries(entries), rejects_path)
    append_new_rows(spark, st.station_table_from_lists(entries), table_path, ["station_id"], ["station_id"])
    return spark.read.parquet(table_path)


def station_list_json_load(spark: SparkSession, folder: str) -> DataFrame:
    """Build the station table from landed JSON station lists, in a fresh folder."""
    work = new_work_dir(spark, "station-lists")
    return load_station_lists_into(spark, read_table(spark, folder, "station_list_files"),
                                   f"{work}/stations", f"{work}/rejected")


def register_table(spark: SparkSession, folder: str, added: list[str] = ()) -> DataFrame:
    """The register table: landed rows plus rows appended later under ``added`` folders.

    ``added`` lists folders written by the report backfill (``backfill_into``)
    or by the live stream (its ``appended`` folder); their partition columns
    are dropped. The result feeds any rollup in ``milpa.operators.stations``.
    Appends only ever add keys the table lacked, so the union has one row per
    key.
    """
    table = read_table(spark, folder, "station_registers")
    for path in added:
        rows = read_if_exists(spark, path)
        if rows is not None:
            table = table.unionByName(rows.select(*REGISTERS.fieldNames()))
    return table
