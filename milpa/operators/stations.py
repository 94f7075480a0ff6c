"""Station table and register analytics.

The register table is keyed on (station_id, date_time) with eight nullable
measures. Rollups bound ``date_time`` inclusively before bucketing, so edge
buckets can be partial; aggregates skip nulls (and NaN, which counts as
null), give null for an all-null group and emit no row for an empty bucket.

Each rollup is one pruned scan, a pushed-down range filter, a partial
aggregate, one shuffle on (bucket, station) and the final aggregate. Hot
stations are combined map-side before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milpa.functions.json_text import only_json
from milpa.functions.readings import clean_measures, nan_to_null, report_cell
from milpa.functions.time import as_timestamp, check_range, month_of, time_bucket
from milpa.operators.tables import first_per_key, mark_first, split_checked
from milpa.schemas import MEASURES

NAME_LIMIT = 256
REGISTER_COLUMNS = ["station_id", "date_time", *MEASURES]


# ---------------------------------------------------------------------------
# Station table
# ---------------------------------------------------------------------------

def _checked_entries(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Entries with ``reason``: null_field, too_long, or null when acceptable."""
    checks = [
        ("null_field", F.col("station_id").isNull() | F.col("latitude").isNull()
         | F.col("longitude").isNull() | F.col("altitude").isNull()),
        ("too_long", (F.char_length("name") > NAME_LIMIT) | (F.char_length("stratum") > NAME_LIMIT)),
    ]
    return split_checked(entries, checks)


def station_entries_checked(entries: DataFrame) -> DataFrame:
    """Every station-list entry with its fate: ``reason`` null when kept.

    Reasons, first applying: 'null_field' (station_id, latitude, longitude or
    altitude null), 'too_long' (name or stratum over 256 code points),
    'duplicate_id' (an accepted entry with the same station_id and a smaller
    entry_no exists). Rejected entries never count as first.
    """
    accepted, rejected = _checked_entries(entries)
    marked = mark_first(accepted, ["station_id"], "entry_no")
    accepted = marked.withColumn(
        "reason", F.when(~F.col("is_first"), F.lit("duplicate_id"))).drop("is_first")
    return accepted.unionByName(rejected)


def station_table(entries: DataFrame) -> DataFrame:
    """The station table built from ``entries`` (landed station list).

    One row per kept station_id: name and stratum as given, latitude and
    longitude as doubles, altitude truncated toward zero to an integer. The
    first accepted entry (smallest entry_no) of each station_id wins.
    """
    accepted, _ = _checked_entries(entries)
    first = first_per_key(
        accepted.select("station_id", "entry_no", "name", "latitude", "longitude", "altitude", "stratum"),
        ["station_id"], ["entry_no"])
    return first.select(
        "station_id", "name",
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
        F.col("altitude").try_cast("int").alias("altitude"),
        "stratum",
    )


def station_list_entries(files: DataFrame) -> DataFrame:
    """The entries of station-list files (``path``, ``content``: a JSON array in UTF-8).

    One row per array element, ``entry_no`` counting from 1 in each file. ``readable``
    is false for a file that is not a JSON array; it gives one row without an entry.
    Coordinates may be numbers or decimal text; any other value counts as null.
    """
    text = F.decode("content", "UTF-8")
    parsed = F.when(only_json(text), F.try_parse_json(text))
    array = F.when(F.schema_of_variant(parsed).startswith("ARRAY"), F.try_variant_get(parsed, "$", "array<variant>"))
    listed = files.select("path", array.alias("entries"))
    rows = listed.select("path", F.col("entries").isNotNull().alias("readable"), F.posexplode_outer("entries"))

    def field(name: str, kind: str) -> Column:
        return F.try_variant_get("col", f"$.{name}", kind)

    def is_number(name: str) -> Column:
        return F.schema_of_variant(field(name, "variant")).rlike("^(BIGINT|DOUBLE|DECIMAL)")

    def number(name: str) -> Column:
        return F.when(is_number(name), field(name, "double")).otherwise(report_cell(field(name, "string")))

    whole = F.schema_of_variant(field("station_id", "variant")) == "BIGINT"
    return rows.filter(~F.col("readable") | F.col("pos").isNotNull()).select(
        "path", "readable", (F.col("pos") + 1).alias("entry_no"),
        F.when(whole, field("station_id", "int")).alias("station_id"), field("name", "string").alias("name"),
        *[number(name).alias(name) for name in ("latitude", "longitude", "altitude")],
        field("stratum", "string").alias("stratum"))


def station_table_from_lists(entries: DataFrame) -> DataFrame:
    """The first accepted entry of each station, by path and place in the file."""
    accepted, _ = _checked_entries(entries.filter("readable").drop("readable"))
    return first_per_key(accepted, ["station_id"], ["path", "entry_no"]).select(
        "station_id", "name", "latitude", "longitude", F.col("altitude").try_cast("int").alias("altitude"),
        "stratum", "path", "entry_no")


def refused_list_entries(entries: DataFrame) -> DataFrame:
    """Files and entries that a station-list load refuses: path, entry_no, reason."""
    _, refused = _checked_entries(entries.filter("readable"))
    files = entries.filter("not readable").withColumn("reason", F.lit("bad_file"))
    return files.unionByName(refused).select("path", "entry_no", "reason")


def rejected_station_entries(entries: DataFrame) -> DataFrame:
    """Entries the station load refuses or drops: entry_no, station_id, reason."""
    checked = station_entries_checked(entries)
    return checked.filter(F.col("reason").isNotNull()).select("entry_no", "station_id", "reason")


def station_lookup(stations: DataFrame, station_id: int | None = None) -> DataFrame:
    """The stored station row for ``station_id``, or every station when None."""
    if station_id is None:
        return stations
    return stations.filter(F.col("station_id") == F.lit(station_id)).limit(1)


def list_stations(stations: DataFrame, ids_only: bool = False) -> DataFrame:
    """All stored stations, or only their ids (the list the live feed polls)."""
    return stations.select("station_id") if ids_only else stations


# ---------------------------------------------------------------------------
# Register queries
# ---------------------------------------------------------------------------

def _in_range(registers: DataFrame, start, end, station_id: int | None = None) -> DataFrame:
    """Rows with start <= date_time <= end; a None bound leaves that side open."""
    cond = F.lit(True)
    if start is not None and end is not None:
        check_range(start, end)
    if start is not None:
        cond = cond & (F.col("date_time") >= as_timestamp(start))
    if end is not None:
        cond = cond & (F.col("date_time") <= as_timestamp(end))
    if station_id is not None:
        cond = cond & (F.col("station_id") == F.lit(station_id))
    if "month" in registers.columns:
        # Month-partitioned register tables: a partition predicate Catalyst cannot derive itself.
        if start is not None and not isinstance(start, Column):
            cond = cond & (F.col("month") >= F.lit(month_of(start)))
        if end is not None and not isinstance(end, Column):
            cond = cond & (F.col("month") <= F.lit(month_of(end)))
    return registers.filter(cond)


def _ordered(df: DataFrame, cols: list, order: str | None) -> DataFrame:
    if order is None:
        return df
    if order == "desc":
        return df.orderBy(*[F.col(c).desc() for c in cols[:1]], *cols[1:])
    return df.orderBy(*cols)


def registers_in_range(registers: DataFrame, start, end, station_id: int | None = None,
                       order: str | None = "asc") -> DataFrame:
    """Raw register rows with start <= date_time <= end, NaN measures as null.

    Ordered by date_time then station_id unless ``order`` is None.
    """
    rows = clean_measures(_in_range(registers, start, end, station_id)).select(*REGISTER_COLUMNS)
    return _ordered(rows, ["date_time", "station_id"], order)


def daily_avg_temp_precip(registers: DataFrame, start, end, station_id: int | None = None,
                          order: str | None = "asc") -> DataFrame:
    """Per UTC day and station: mean temperature and total precipitation."""
    rows = _in_range(registers, start, end, station_id)
    out = (rows.groupBy(time_bucket("day", "date_time").alias("day"), "station_id")
           .agg(F.avg(nan_to_null("temperature")).alias("avg_temp"),
                F.sum(nan_to_null("precipitation")).alias("total_precip")))
    return _ordered(out, ["day", "station_id"], order)


def hourly_avg_temp_last_day(registers: DataFrame, as_of=None, order: str | None = "desc") -> DataFrame:
    """Per UTC hour and station: mean temperature of rows from ``as_of - 24h`` on.

    There is no upper bound, so rows later than ``as_of`` count. ``as_of``
    defaults to the current time.
    """
    ref = F.current_timestamp() if as_of is None else as_timestamp(as_of)
    rows = registers.filter(F.col("date_time") >= ref - F.expr("INTERVAL 24 HOURS"))
    if "month" in registers.columns and as_of is not None:
        first = as_of if isinstance(as_of, dt.datetime) else dt.datetime.fromisoformat(str(as_of))
        rows = rows.filter(F.col("month") >= F.lit(month_of(first - dt.timedelta(hours=24))))
    out = (rows.groupBy(time_bucket("hour", "date_time").alias("bucket"), "station_id")
           .agg(F.avg(nan_to_null("temperature")).alias("avg_temp")))
    return _ordered(out, ["bucket", "station_id"], order)


def daily_extremes(registers: DataFrame, start, end, station_id: int | None = None,
                   order: str | None = "asc") -> DataFrame:
    """Per UTC day and station: max/min temperature, max wind speed, min radiation."""
    rows = _in_range(registers, start, end, station_id)
    out = (rows.groupBy(time_bucket("day", "date_time").alias("day"), "station_id")
           .agg(F.max(nan_to_null("temperature")).alias("max_temp"),
                F.min(nan_to_null("temperature")).alias("min_temp"),
                F.max(nan_to_null("wind_speed")).alias("max_wind_speed"),
                F.min(nan_to_null("radiation")).alias("min_radiation")))
    return _ordered(out, ["day", "station_id"], order)


def weekly_precipitation(registers: DataFrame, start, end, order: str | None = "asc") -> DataFrame:
    """Per Monday-aligned UTC week and station: total precipitation."""
    rows = _in_range(registers, start, end)
    out = (rows.groupBy(time_bucket("week", "date_time").alias("week"), "station_id")
           .agg(F.sum(nan_to_null("precipitation")).alias("total_precip")))
    return _ordered(out, ["week", "station_id"], order)


def hourly_station_comparison(registers: DataFrame, start, end, order: str | None = "asc") -> DataFrame:
    """Per station and UTC hour: mean temperature, for side-by-side comparison."""
    rows = _in_range(registers, start, end)
    out = (rows.groupBy("station_id", time_bucket("hour", "date_time").alias("hour"))
           .agg(F.avg(nan_to_null("temperature")).alias("avg_temp"))
           .select("station_id", "avg_temp", "hour"))
    return _ordered(out, ["hour", "station_id"], order)


def hourly_heat_index(registers: DataFrame, start, end, order: str | None = "asc") -> DataFrame:
    """Per UTC hour and station: mean of the stored heat_index measure."""
    rows = _in_range(registers, start, end)
    out = (rows.groupBy(time_bucket("hour", "date_time").alias("hour"), "station_id")
           .agg(F.avg(nan_to_null("heat_index")).alias("avg_heat_index")))
    return _ordered(out, ["hour", "station_id"], order)


def last_registers(registers: DataFrame) -> DataFrame:
    """Per station: newest date_time with that row's temperature, wind and precipitation.

    A null (or NaN) in the newest row stays null. Each value has its own
    ``max_by``, which keeps the map-side-combined aggregate a hash aggregate.
    """
    def newest(measure: str) -> Column:
        return F.max_by(nan_to_null(measure), "date_time")

    return (registers.groupBy("station_id")
            .agg(newest("temperature").alias("last_temp"), newest("wind_speed").alias("last_wind_speed"),
                 newest("precipitation").alias("last_precip"), F.max("date_time").alias("date_time")))


def last_values(registers: DataFrame) -> DataFrame:
    """Per station: temperature, wind speed and precipitation of its newest row."""
    return last_registers(registers).drop("date_time")
