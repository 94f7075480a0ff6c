"""A register table that finds new keys without moving old rows, and keeps its rollups current.

Rows lie in buckets by station and time, so a batch is dealt into the same buckets and
compared there; only the batch is shuffled. Each load also stores the sums, counts and
extremes of the hours its new readings fall in. Hours, days and weeks are put together from
those, without reading a register again, and late readings count in the buckets they
belong to.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType, TimestampType

from milpa.functions.readings import clean_measures
from milpa.functions.time import BUCKET_WIDTHS, time_bucket
from milpa.operators.loads import Load, finished_loads, finished_rows
from milpa.operators.tables import REGISTER_KEY, first_per_key
from milpa.schemas import REGISTERS

#: How stored parts of each aggregate are made from readings and put together: column, measure, parts, whole.
_MERGED = [("temp_sum", "temperature", F.sum, F.sum), ("temp_count", "temperature", F.count, F.sum),
           ("max_temp", "temperature", F.max, F.max), ("min_temp", "temperature", F.min, F.min),
           ("total_precip", "precipitation", F.sum, F.sum), ("max_wind_speed", "wind_speed", F.max, F.max),
           ("min_radiation", "radiation", F.min, F.min), ("heat_sum", "heat_index", F.sum, F.sum),
           ("heat_count", "heat_index", F.count, F.sum)]

HOURLY = StructType([
    StructField("station_id", IntegerType()), StructField("hour", TimestampType()), StructField("readings", LongType()),
    *(StructField(name, LongType() if parts is F.count else DoubleType()) for name, _, parts, _ in _MERGED)])


def _mean(total: str, count: str) -> Column:
    return F.try_divide(F.col(total), F.col(count))


class RegisterTable:
    """Registers in ``path`` with their hourly parts; one writer at a time.

    The session knows the rows as table ``name`` until ``close``; the files stay and can be
    opened again, with the same number of buckets: about one for each 100 million rows,
    and as many as there are cores.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 16) -> None:
        self.spark, self.path, self.buckets = spark, path.rstrip("/"), buckets
        self.loads_path = f"{self.path}/loads"
        self.name = f"registers_{hashlib.md5(self.path.encode()).hexdigest()}"
        key = ", ".join(REGISTER_KEY)
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in REGISTERS.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}, load_id string) USING parquet "
                  f"PARTITIONED BY (load_id) CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS "
                  f"LOCATION '{self.path}/registers'")
        if finished_loads(spark, self.loads_path):
            spark.catalog.recoverPartitions(self.name)

    def rows(self) -> DataFrame:
        """The registers that finished loads have added."""
        loads = finished_loads(self.spark, self.loads_path)
        return self.spark.table(self.name).filter(F.col("load_id").isin(loads)).drop("load_id")

    def new_rows(self, batch: DataFrame, order: Sequence[str | Column] = ("date_time",)) -> DataFrame:
        """The first row by ``order`` of each key that the table lacks, NaN measures as null."""
        first = first_per_key(clean_measures(batch), REGISTER_KEY, order).select(*REGISTERS.fieldNames())
        # Dealt like the table's buckets, or else Spark might deal the table's rows like the batch. An anti join
        # would be moved before that step.
        known = self.rows().select(*REGISTER_KEY, F.lit(True).alias("_known")).hint("merge")
        return (first.repartition(self.buckets, *REGISTER_KEY).join(known, REGISTER_KEY, "left")
                .filter("_known is null").drop("_known"))

    def append(self, batch: DataFrame, order: Sequence[str | Column] = ("date_time",)) -> DataFrame:
        """Add the ``new_rows`` of a batch and the parts of their hours; returns the rows added.

        A batch that is loaded again adds nothing, and one that stopped halfway can be
        loaded again.
        """
        load = Load(self.spark, self.loads_path)
        (self.new_rows(batch, order).select(*REGISTERS.fieldNames(), F.lit(load.load_id).alias("load_id"))
         .write.insertInto(self.name))
        added = self.spark.table(self.name).filter(F.col("load_id") == load.load_id).drop("load_id")
        parts = added.groupBy("station_id", time_bucket("hour", "date_time").alias("hour")).agg(
            F.count(F.lit(1)).alias("readings"), *[made(measure).alias(name) for name, measure, made, _ in _MERGED])
        load.append(parts, f"{self.path}/hourly")
        load.finish()
        return added

    def rollups(self, widths: Sequence[str] = tuple(BUCKET_WIDTHS)) -> DataFrame:
        """Readings, means, totals and extremes per station and UTC hour, day and week with a reading."""
        parts = finished_rows(self.spark, f"{self.path}/hourly", self.loads_path, HOURLY)
        buckets = F.array(*[F.struct(F.lit(width).alias("width"), time_bucket(width, "hour").alias("bucket"))
                            for width in widths])
        merged = (parts.withColumn("_b", F.explode(buckets)).groupBy("_b.width", "station_id", "_b.bucket")
                  .agg(F.sum("readings").alias("readings"), *[whole(name).alias(name) for name, _, _, whole in _MERGED]))
        return merged.select(
            "width", "station_id", "bucket", "readings", _mean("temp_sum", "temp_count").alias("avg_temp"), "max_temp",
            "min_temp", "total_precip", "max_wind_speed", "min_radiation", _mean("heat_sum", "heat_count").alias("avg_heat_index"))

    def close(self) -> None:
        """Forget the table's name; its files stay."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
