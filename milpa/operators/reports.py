"""Station report backfill: spreadsheet rows into the register table.

Report rows name their station in ``estacion`` and give a local wall time in
``fecha``. A row is resolved to a station id by exact name (the last catalog
entry wins for a repeated name), its time is parsed in the network's local
zone and stored as UTC, its cells become numbers, and per (station_id,
date_time) the first row in arrival order (file_name by code point, then
row_no) is kept. Keys the register table already has are skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milpa.functions.readings import report_cell
from milpa.functions.time import REPORT_TIME_ZONE, parse_report_time
from milpa.operators.joins import prune_to_months
from milpa.operators.tables import first_per_key, new_rows

# Report cell and the register measure it fills; eto has no register column.
CELL_TO_MEASURE = {
    "temperatura": "temperature",
    "radiacion": "radiation",
    "humedad_relativa": "relative_humidity",
    "precipitacion": "precipitation",
    "velocidad_viento": "wind_speed",
    "mojadura": "wetness",
    "direccion_viento": "wind_direction",
    "indice_calor": "heat_index",
}

REGISTER_COLUMNS = ["station_id", "date_time", *CELL_TO_MEASURE.values()]


def station_names(entries: DataFrame) -> DataFrame:
    """Name -> station_id, the entry with the largest entry_no winning a repeated name."""
    return (entries.filter(F.col("name").isNotNull())
            .groupBy("name").agg(F.max_by("station_id", "entry_no").alias("station_id")))


def resolve_report_stations(reports: DataFrame, entries: DataFrame) -> DataFrame:
    """Every report row with the station id its exact ``estacion`` name gives (or null)."""
    names = station_names(entries).withColumnRenamed("name", "estacion")
    return reports.join(names, on="estacion", how="left")


def parse_report_times(reports: DataFrame, zone: str = REPORT_TIME_ZONE) -> DataFrame:
    """file_name, row_no, fecha and the UTC instant it denotes (null if unreadable)."""
    return reports.select("file_name", "row_no", "fecha",
                          parse_report_time("fecha", zone).alias("date_time"))


def normalize_report(resolved: DataFrame, zone: str = REPORT_TIME_ZONE) -> DataFrame:
    """Resolved report rows in register shape, with arrival order and a refusal reason."""
    measures = {m: report_cell(c) for c, m in CELL_TO_MEASURE.items()}
    shaped = resolved.select(
        "file_name", "row_no", "station_id",
        parse_report_time("fecha", zone).alias("date_time"),
        *[expr.alias(name) for name, expr in measures.items()])
    return shaped


def checked_report_rows(reports: DataFrame, entries: DataFrame, zone: str = REPORT_TIME_ZONE) -> DataFrame:
    """Every report row in register shape, with the ``reason`` it is refused for, or null."""
    shaped = normalize_report(resolve_report_stations(reports, entries), zone)
    return shaped.withColumn("reason", F.when(F.col("station_id").isNull(), "unknown_station")
                             .when(F.col("date_time").isNull(), "bad_time"))


def refused_rows(checked: DataFrame) -> DataFrame:
    """Refused rows of ``checked_report_rows`` with their reason."""
    return checked.filter("reason is not null").select("file_name", "row_no", "reason")


def backfill_rows(checked: DataFrame, registers: DataFrame | None, carry: Sequence[str] = ()) -> DataFrame:
    """The register rows a backfill appends: first per key, new keys only.

    ``checked`` holds the written result of ``checked_report_rows``, as it is read
    several times. ``carry`` names columns of the place a row comes from,
    ``file_name`` and ``row_no``, to return beside the register columns.
    """
    accepted = checked.filter("reason is null")
    first = first_per_key(accepted, ["station_id", "date_time"], ["file_name", "row_no"])
    if registers is not None:
        registers = prune_to_months(registers, accepted, "date_time")
    return new_rows(first.select(*REGISTER_COLUMNS, *carry), registers, ["station_id", "date_time"])
