"""The live feed as Structured Streaming jobs.

``start_ingest`` reads landed messages as a file stream and puts each
micro-batch through the same parsing, freshness rule and checks as the batch
form, in seq order within the batch. It writes:

* ``marks/``       per station, the newest reading time accepted so far: the state
  that the next batch starts from, which never expires;
* ``passing/``     messages that passed the freshness rule (seq, station, time);
* ``appended/``    new register rows (known station, key not stored yet);
* ``rejected/``    refused messages with one reason;
* ``hourly/``      per-batch (station, hour) temperature sums and counts,
  which ``hourly_avg_temp`` merges into the current hourly averages.

Every micro-batch writes into folders named by its batch id with overwrite
mode, so a batch replayed after a failure replaces its own output instead of
adding to it; together with the checkpoint this makes restarts lossless and
duplicate-free. ``ingest_landed`` does the same for a table whose files hold
messages in any order: its micro-batches are ranges of seq.
``start_freshness`` is an update-mode streaming aggregate of the latest accepted
reading and poll time per station.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Collection, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming import StreamingQuery

from milpa.functions.time import time_bucket, utc_month
from milpa.operators import live
from milpa.operators.joins import prune_to_months
from milpa.operators.tables import first_per_key, read_if_exists
from milpa.schemas import MEASURES, STATION_MESSAGES

#: Messages of a landed table in one micro-batch, about.
MESSAGES_PER_BATCH = 20_000_000
OUTPUTS = ("passing", "appended", "rejected", "hourly")


def read_message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed message files that the pattern or folder ``path`` names, as a stream, oldest first."""
    reader = spark.readStream.schema(STATION_MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _route(stations: DataFrame, registers: DataFrame | None, out: str, outputs: Collection[str] = OUTPUTS):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Marks of the batch before, never this one's own: a replay sees what the first attempt saw.
        marks = read_if_exists(spark, f"{out}/marks/batch_id={batch_id - 1}")
        scanned = live.freshness(live.parse_messages(batch), marks=marks).persist()
        try:
            newest = scanned.groupBy("station_id").agg(F.max("date_time").alias("last_time"))
            if marks is not None:
                newest = newest.unionByName(marks).groupBy("station_id").agg(F.max("last_time").alias("last_time"))
            newest.write.mode("overwrite").parquet(f"{out}/marks/batch_id={batch_id}")
            passing = scanned.filter(F.col("passed"))
            if "passing" in outputs:
                passing.select("seq", "station_id", "date_time").write.mode("overwrite").parquet(
                    f"{out}/passing/batch_id={batch_id}")
            if not {"appended", "rejected", "hourly"} & set(outputs):
                return
            stored = None if registers is None else prune_to_months(registers, passing, "date_time")
            appended, refused = live.route_passing(passing, stations, stored)
            if "appended" in outputs:
                appended.withColumn("month", utc_month("date_time")) \
                    .sortWithinPartitions("station_id", "date_time").write.mode("overwrite") \
                    .partitionBy("month").parquet(f"{out}/appended/batch_id={batch_id}")
            if "rejected" in outputs:
                untimed = (scanned.filter(F.col("status").isin("unparseable", "bad_time"))
                           .select("seq", "station_id", F.col("status").alias("reason")))
                refused.unionByName(untimed).write.mode("overwrite").parquet(
                    f"{out}/rejected/batch_id={batch_id}")
            if "hourly" in outputs:
                hourly = (appended.groupBy("station_id", time_bucket("hour", "date_time").alias("hour"))
                          .agg(F.sum("temperature").alias("temp_sum"),
                               F.count(F.lit(1)).alias("readings")))
                hourly.write.mode("overwrite").parquet(f"{out}/hourly/batch_id={batch_id}")
        finally:
            scanned.unpersist()
    return handle


def start_ingest(spark: SparkSession, messages_path: str, stations: DataFrame,
                 registers: DataFrame | None, out: str, checkpoint: str,
                 max_files_per_trigger: int | None = None, available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Start the live ingest from landed files in folder ``messages_path`` into ``out``.

    Keep ``out`` and ``checkpoint`` together: a restart goes on from both. Cap the
    files per trigger only if files arrive in seq order; the part files of one
    landing do not.
    """
    stream = read_message_stream(spark, messages_path, max_files_per_trigger)
    writer = (stream.writeStream.foreachBatch(_route(stations, registers, out))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def seq_borders(messages: DataFrame, rows_per_batch: int) -> list[int]:
    """Borders that cut the messages into ranges of seq with about ``rows_per_batch`` rows each.

    The first border lies before all messages, the last is the highest seq; an empty table has none.
    """
    rows, first, last = messages.agg(F.count("seq"), F.min("seq"), F.max("seq")).first()
    if not rows:
        return []
    ranges = math.ceil(rows / rows_per_batch)
    inner = messages.approxQuantile("seq", [i / ranges for i in range(1, ranges)], 0.1 / ranges) if ranges > 1 else []
    return sorted({first - 1, last} | {int(border) for border in inner})


def _range_source(borders: list[int]) -> type[DataSource]:
    """A streaming source with one row a micro-batch: the next range of seq, ``after`` < seq <= ``upto``.

    Its offset is the last seq that was read. A restarted query goes on from there, also
    with other borders. The classes are local so that they reach Python workers by value.
    """
    class Ranges(DataSourceStreamReader):
        def __init__(self) -> None:
            self.read_upto = borders[0]

        def initialOffset(self) -> dict:
            return {"seq": borders[0]}

        def latestOffset(self) -> dict:
            return {"seq": next((border for border in borders if border > self.read_upto), self.read_upto)}

        def partitions(self, start: dict, end: dict) -> list[InputPartition]:
            # Spark also calls this with an empty range, to tell a restarted source where it stopped.
            self.read_upto = end["seq"]
            return [InputPartition((start["seq"], end["seq"]))] if start != end else []

        def read(self, partition: InputPartition) -> Iterator[tuple]:
            yield partition.value

    name = f"seq_ranges_{uuid.uuid4().hex[:12]}"

    class Source(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> str:
            return "after bigint, upto bigint"

        def streamReader(self, schema) -> DataSourceStreamReader:
            return Ranges()

    return Source


def ingest_landed(spark: SparkSession, messages_path: str, stations: DataFrame, registers: DataFrame | None,
                  out: str, checkpoint: str, rows_per_batch: int = MESSAGES_PER_BATCH,
                  outputs: Collection[str] = OUTPUTS) -> None:
    """Ingest a landed message table into ``out``, in seq order and in micro-batches of bounded size.

    The order of the table's files doesn't matter: each micro-batch reads its range of seq
    through a filter that skips row groups outside it. Returns when all messages present
    at the start are read. A later call with the same ``out`` and ``checkpoint`` goes on after the
    highest seq read so far, so messages that land late, below it, are not seen; use
    ``start_ingest`` for such a feed. ``outputs`` names the outputs to write.
    """
    messages = spark.read.schema(STATION_MESSAGES).parquet(messages_path)
    borders = seq_borders(messages, rows_per_batch)
    if not borders:
        return
    source = _range_source(borders)
    spark.dataSource.register(source)
    handle = _route(stations, registers, out, outputs)

    def read_range(batch: DataFrame, batch_id: int) -> None:
        for after, upto in batch.collect():
            handle(messages.filter((F.col("seq") > after) & (F.col("seq") <= upto)), batch_id)

    query = (spark.readStream.format(source.name()).load().writeStream.foreachBatch(read_range)
             .option("checkpointLocation", checkpoint).start())
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def appended_rows(spark: SparkSession, out: str) -> DataFrame:
    """Register rows the ingest has appended so far."""
    rows = read_if_exists(spark, f"{out}/appended")
    if rows is None:
        return spark.createDataFrame([], "station_id int, date_time timestamp, "
                                     + ", ".join(f"{m} double" for m in MEASURES))
    return rows.drop("batch_id", "month")


def passing_rows(spark: SparkSession, out: str) -> DataFrame:
    """Messages that passed the freshness rule so far: seq, station_id, date_time."""
    rows = read_if_exists(spark, f"{out}/passing")
    if rows is None:
        return spark.createDataFrame([], "seq bigint, station_id int, date_time timestamp")
    return rows.select("seq", "station_id", "date_time")


def rejected_rows(spark: SparkSession, out: str) -> DataFrame:
    """Refused messages so far, one row per seq (redelivered copies collapse)."""
    rows = read_if_exists(spark, f"{out}/rejected")
    if rows is None:
        return spark.createDataFrame([], "seq bigint, station_id int, reason string")
    return first_per_key(rows.select("seq", "station_id", "reason"), ["seq"], ["reason"])


def hourly_avg_temp(spark: SparkSession, out: str) -> DataFrame:
    """Current hourly average temperature per station over the appended rows."""
    parts = read_if_exists(spark, f"{out}/hourly")
    if parts is None:
        return spark.createDataFrame([], "station_id int, hour timestamp, avg_temp double, readings bigint")
    merged = parts.groupBy("station_id", "hour").agg(F.sum("temp_sum").alias("s"),
                                                     F.sum("readings").alias("readings"))
    return merged.select("station_id", "hour", (F.col("s") / F.col("readings")).alias("avg_temp"),
                         "readings")


def start_freshness(spark: SparkSession, messages_path: str, out: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Update-mode aggregate of last_updated and last_checked per station into ``out``."""
    parsed = live.parse_messages(read_message_stream(spark, messages_path, max_files_per_trigger))
    polled = F.when(F.col("date_time").isNotNull(), F.col("received_at"))
    agg = parsed.groupBy("station_id").agg(F.max("date_time").alias("last_updated"),
                                           F.max(polled).alias("last_checked"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.filter(F.col("last_updated").isNotNull()).write.mode("overwrite").parquet(
            f"{out}/updates/batch_id={batch_id}")

    return (agg.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def freshness_state(spark: SparkSession, out: str) -> DataFrame:
    """The latest freshness per station from the update-mode output."""
    updates = read_if_exists(spark, f"{out}/updates")
    if updates is None:
        return spark.createDataFrame([], "station_id int, last_updated timestamp, last_checked timestamp")
    return updates.groupBy("station_id").agg(F.max("last_updated").alias("last_updated"),
                                             F.max("last_checked").alias("last_checked"))
