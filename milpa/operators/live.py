"""Live station feed: parse landed messages, apply the freshness rule, route rows.

A landed message is an envelope (seq, station_id, received_at) around a JSON
body ``{"fecha": "dd-mm hh:mm", "lecturas": {key: value}}``. Statuses, in
order: 'unparseable' (body is not JSON), 'empty' (null body, or lecturas
null, not an object or empty), 'bad_time' (fecha unreadable or a day missing
from the year tried), 'bad_reading' (a measure null or not numeric text),
else 'ok'. An absent measure key reads as 0.0.

The freshness rule keeps, per station in seq order, a message with a valid
time (ok or bad_reading) only if its time is strictly later than every
earlier kept one. Equivalently: later than the maximum valid time among the
station's earlier messages, a prefix maximum that is computed here without
gathering a station into one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milpa.functions.json_text import STRICT_JSON, beside_nothing, valid_json
from milpa.functions.readings import reading_value
from milpa.functions.time import fecha_at_year, fecha_parts, received_year, time_bucket
from milpa.schemas import MEASURES

# Body key of each register measure, in register order.
READING_KEYS = {
    "temperature": "temperatura",
    "radiation": "radiacion",
    "relative_humidity": "humedad_relativa",
    "precipitation": "precipitacion",
    "wind_speed": "velocidad_viento",
    "wetness": "mojadura",
    "wind_direction": "direccion_viento",
    "heat_index": "indice_calor",
}

VALID_TIME = ["ok", "bad_reading"]
PARSED_COLUMNS = ["seq", "station_id", "received_at", "status", "date_time", *MEASURES]


BODY_FIELDS = "fecha:string,lecturas:map<string,string>"


def _reading(readings: Column, key: str, missing: float | None) -> Column:
    present = F.map_contains_key(readings, F.lit(key))
    return F.when(~present, F.lit(missing).cast("double")).otherwise(
        reading_value(F.element_at(readings, F.lit(key))))


def parse_messages(messages: DataFrame, missing: float | None = 0.0) -> DataFrame:
    """Every landed message with a status, its reading time and eight measures.

    Nothing is dropped. ``date_time`` is null for unparseable, empty and
    bad_time messages; measures are null unless the status is 'ok'.
    ``missing`` is the value of an absent key. Works on batch and streaming
    frames alike.

    The body is read as the first of two elements of a JSON array, so text after
    it cannot pass. Where that finds no fields, ``valid_json`` judges validity.
    ``from_json`` reads a JSON number in ``lecturas`` as its text,
    keeps a JSON null as a null entry (unlike an absent key), and gives a null
    map for ``[]``, ``null`` or any non-object. Each stage is its own
    projection so the body is decoded once per row.
    """
    decoded = messages.select(
        "seq", "station_id", "received_at", "body",
        F.from_json(beside_nothing("body"), f"array<struct<{BODY_FIELDS}>>", STRICT_JSON).alias("_a"))
    decoded = decoded.select("seq", "station_id", "received_at", "body",
                             F.when(F.size("_a") == 2, F.col("_a")[0]).alias("_j"))
    nothing = F.col("_j").isNull() | (F.col("_j.fecha").isNull() & F.col("_j.lecturas").isNull())
    fields = decoded.select(
        "seq", "station_id", "received_at",
        # The second, validating parse runs only where from_json found no field.
        F.coalesce(F.when(nothing & F.col("body").isNotNull(), ~valid_json("body")),
                   F.lit(False)).alias("_bad_json"),
        F.col("_j.lecturas").alias("_r"), fecha_parts(F.col("_j.fecha")).alias("_p"))
    candidate = fields.select(
        "seq", "station_id", "received_at", "_bad_json", "_r", "_p",
        fecha_at_year("_p", received_year("received_at")).alias("_t1"))
    # A time later than its arrival belongs to the previous year (see infer_year).
    inferred = F.when(F.col("_t1") > F.col("received_at"),
                      fecha_at_year("_p", received_year("received_at") - 1)).otherwise(F.col("_t1"))
    valued = candidate.select(
        "seq", "station_id", "received_at", "_bad_json", "_r",
        (F.coalesce(F.size("_r"), F.lit(0)) <= 0).alias("_empty"),
        inferred.alias("_t"),
        *[_reading(F.col("_r"), k, missing).alias(m) for m, k in READING_KEYS.items()])
    any_bad = F.lit(False)
    for m in MEASURES:
        any_bad = any_bad | F.col(m).isNull()
    status = (F.when(F.col("_bad_json"), F.lit("unparseable"))
              .when(F.col("_empty"), F.lit("empty"))
              .when(F.col("_t").isNull(), F.lit("bad_time"))
              .when(any_bad, F.lit("bad_reading"))
              .otherwise(F.lit("ok")))
    # The reading time depends only on the JSON, emptiness and time checks, so
    # plans that need date_time alone never evaluate the eight readings.
    timed = F.when(~F.col("_bad_json") & ~F.col("_empty"), F.col("_t"))
    out = valued.select("seq", "station_id", "received_at", timed.alias("date_time"), *MEASURES,
                        status.alias("status"))
    return out.select(
        "seq", "station_id", "received_at", "status", "date_time",
        *[F.when(F.col("status") == "ok", F.col(m)).alias(m) for m in MEASURES])


def drop_empty_messages(parsed: DataFrame) -> DataFrame:
    """Parsed messages without the empty polls (null body or no readings).

    Place it after a shuffle or aggregate of the parsed rows where possible:
    Catalyst pushes a filter on a parsed column into the parsing projection.
    """
    return parsed.filter(F.col("status") != "empty")


def prior_max(df: DataFrame, key: str, order: str, value: str, out: str = "prior_max",
              rows_per_chunk: int = 2_000_000) -> DataFrame:
    """Add ``out``: the max of ``value`` over earlier rows (by ``order``) of the same ``key``.

    A prefix maximum computed as a two-level scan so that no key is held by a
    single task. The ``order`` range is cut into chunks of about
    ``rows_per_chunk`` rows; a window inside each (key, chunk) gives the
    running maximum there, the chunk maxima (a small table) give the maximum
    carried in from earlier chunks, and the two combine. Only one shuffle of
    the rows happens: the chunk maxima are read from the windowed rows, which
    are already partitioned by (key, chunk). Null values are skipped.
    Chunks end at approximate quantiles of ``order``, so gaps and stray values
    do not make them uneven. Rows with equal ``order`` are taken in any order.
    """
    chunks = max(1, math.ceil(df.select(order).count() / rows_per_chunk))
    borders = df.select(order).approxQuantile(order, [i / chunks for i in range(1, chunks)], 0.1 / chunks) \
        if chunks > 1 else []
    chunk = F.size(F.filter(F.array(*[F.lit(b) for b in sorted(set(borders))]), lambda b: b <= F.col(order))) \
        if borders else F.lit(0)
    chunked = df.withColumn("_chunk", chunk)
    inside = Window.partitionBy(key, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    scanned = chunked.withColumn("_inside", F.max(value).over(inside))
    per_chunk = chunked.groupBy(key, "_chunk").agg(F.max(value).alias("_cmax"))
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_chunk.select(key, "_chunk", F.max("_cmax").over(before).alias("_carry"))
    joined = scanned.join(carried, on=[key, "_chunk"], how="left")
    return joined.withColumn(out, F.greatest("_inside", "_carry")).drop("_chunk", "_inside", "_carry")


def freshness(parsed: DataFrame, rows_per_chunk: int = 2_000_000, marks: DataFrame | None = None) -> DataFrame:
    """Distinct parsed messages (one per seq) with the ``passed`` freshness flag.

    Redelivered copies share a seq and are identical, so they are collapsed
    first, by an aggregate that combines copies map-side; a message copied
    many times therefore never lands whole in one task. ``passed`` is null
    for messages without a valid time (they take no part: their
    ``date_time`` is null, which the running maximum skips). Filters on
    status belong after this scan: a filter on parsed columns placed before
    it would be pushed into the parsing projection and re-evaluate it once
    per use. ``marks`` (station_id, last_time) holds the newest time that each
    station passed in earlier batches.
    """
    distinct = parsed.dropDuplicates(["seq"])
    scanned = prior_max(distinct, "station_id", "seq", "date_time", rows_per_chunk=rows_per_chunk)
    if marks is not None:
        scanned = (scanned.join(marks, "station_id", "left")
                   .withColumn("prior_max", F.greatest("prior_max", "last_time")).drop("last_time"))
    passed = F.when(F.col("date_time").isNotNull(),
                    F.col("prior_max").isNull() | (F.col("date_time") > F.col("prior_max")))
    return scanned.withColumn("passed", passed).drop("prior_max")


def keep_newer_readings(parsed: DataFrame) -> DataFrame:
    """seq, station_id, date_time of every message that passes the freshness rule."""
    return freshness(parsed).filter(F.col("passed")).select("seq", "station_id", "date_time")


def station_freshness(parsed: DataFrame) -> DataFrame:
    """Per station: latest accepted reading time and latest poll that carried data.

    The latest passing time equals the latest valid time (the message holding
    the maximum always passes, or an earlier one with the same time did), so
    this is one map-side-combined aggregate. ``date_time`` is null exactly for
    messages without a valid time, so no filter precedes the aggregate.
    """
    polled = F.when(F.col("date_time").isNotNull(), F.col("received_at"))
    agg = parsed.groupBy("station_id").agg(F.max("date_time").alias("last_updated"),
                                           F.max(polled).alias("last_checked"))
    return agg.filter(F.col("last_updated").isNotNull())


def known_stations(stations: DataFrame) -> DataFrame:
    """Distinct station ids flagged ``_known``."""
    return stations.select("station_id").distinct().withColumn("_known", F.lit(True))


def route_passing(passing: DataFrame, stations: DataFrame, registers: DataFrame | None,
                  known: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Split messages that passed the freshness rule into (appended rows, refusals).

    Refusals: 'bad_reading', else 'unknown_station' (not in the station
    table), else 'duplicate_key' ((station_id, date_time) already stored).
    ``known`` may pass the result of ``known_stations`` computed once.
    """
    if known is None:
        known = known_stations(stations)
    tagged = passing.join(known, on="station_id", how="left")
    if registers is not None:
        stored = registers.select("station_id", "date_time").withColumn("_stored", F.lit(True))
        tagged = tagged.join(stored, on=["station_id", "date_time"], how="left")
    else:
        tagged = tagged.withColumn("_stored", F.lit(None).cast("boolean"))
    reason = (F.when(F.col("status") == "bad_reading", F.lit("bad_reading"))
              .when(F.col("_known").isNull(), F.lit("unknown_station"))
              .when(F.col("_stored").isNotNull(), F.lit("duplicate_key")))
    routed = tagged.withColumn("reason", reason)
    appended = routed.filter(F.col("reason").isNull()).select("station_id", "date_time", *MEASURES)
    refused = routed.filter(F.col("reason").isNotNull()).select("seq", "station_id", "reason")
    return appended, refused


def ingest_batch(messages: DataFrame, stations: DataFrame, registers: DataFrame | None
                 ) -> tuple[DataFrame, DataFrame]:
    """Batch form of the live ingest: (appended register rows, refused messages).

    Each distinct seq is appended, dropped silently (empty, or failing the
    freshness rule) or refused with one reason.
    """
    scanned = freshness(parse_messages(messages))
    appended, refused = route_passing(scanned.filter(F.col("passed")), stations, registers)
    untimed = (scanned.filter(F.col("status").isin("unparseable", "bad_time"))
               .select("seq", "station_id", F.col("status").alias("reason")))
    return appended, refused.unionByName(untimed)


def hourly_avg_temp(appended: DataFrame) -> DataFrame:
    """Per station and UTC hour of appended rows: mean temperature and row count."""
    return (appended.groupBy("station_id", time_bucket("hour", "date_time").alias("hour"))
            .agg(F.avg("temperature").alias("avg_temp"), F.count(F.lit(1)).alias("readings")))
