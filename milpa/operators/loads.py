"""Loads that write several tables and count only once all of them are written.

Every load appends to each table in a folder of its own. When the last table is
written, the load enters itself in a list of finished loads. Readers take the folders
of listed loads only: what a load that stopped halfway has left behind never counts,
and the same load can simply run again. One load runs at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from milpa.operators.tables import read_if_exists

LOADS = "load_id string, finished_at timestamp"


class Load:
    """One load into tables that share the list of finished loads at ``loads_path``."""

    def __init__(self, spark: SparkSession, loads_path: str) -> None:
        self.spark, self.loads_path = spark, loads_path
        self.load_id = f"load-{uuid.uuid4().hex}"

    def append(self, rows: DataFrame, path: str, partition_by: Sequence[str] = (),
               options: Mapping[str, str] | None = None) -> None:
        """Add ``rows`` to the table at ``path``; they count when the load is finished."""
        rows.write.options(**options or {}).partitionBy(*partition_by).parquet(f"{path}/load_id={self.load_id}")

    def written(self, path: str, schema: StructType) -> DataFrame:
        """What this load added to the table at ``path``, finished or not."""
        return self.spark.read.schema(schema).parquet(f"{path}/load_id={self.load_id}")

    def finish(self) -> None:
        """Make everything that this load wrote count, in a single file."""
        (self.spark.range(1).select(F.lit(self.load_id).alias("load_id"), F.current_timestamp().alias("finished_at"))
         .coalesce(1).write.mode("append").parquet(self.loads_path))


def finished_loads(spark: SparkSession, loads_path: str) -> list[str]:
    """The ids of all finished loads; none if the list does not exist yet."""
    loads = read_if_exists(spark, loads_path, LOADS)
    return [] if loads is None else sorted(row.load_id for row in loads.select("load_id").distinct().collect())


def finished_rows(spark: SparkSession, path: str, loads_path: str, schema: StructType) -> DataFrame:
    """Rows that finished loads added to the table at ``path``; none if there are none yet."""
    finished = finished_loads(spark, loads_path)
    if not finished:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path}/load_id={load}" for load in finished])
