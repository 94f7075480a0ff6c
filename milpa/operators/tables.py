"""Keyed-table maintenance on plain Parquet folders.

Parquet enforces no key, so each constraint of the register and catalog
tables is an operator here:

* ``first_per_key`` keeps the first row of every key in an explicit arrival
  order (never a bare ``dropDuplicates``, whose survivor is arbitrary);
* ``new_rows`` keeps rows whose key the target table lacks (insert-if-absent);
* ``append_new_rows`` writes those rows, so reloading a batch adds nothing;
* ``split_checked`` divides rows into accepted ones and rejects with a reason;
* ``with_parents`` / ``orphans`` enforce foreign keys;
* ``delete_keys`` is the cascading delete, written to a new location.

All of them shuffle on the key at most once and aggregate map-side first, so
a key holding a large share of the rows is combined before the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the row that sorts first by ``order``.

    Runs as a partial plus final ``min_by`` aggregate, so a hot key is reduced
    inside each map task before the shuffle. ``order`` must tell rows of one key
    apart (ties keep an arbitrary one of the tied rows).
    """
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.select(*keys).distinct()
    ordering = F.struct(*_cols(order))
    row = F.struct(*[F.col(c) for c in others])
    picked = df.groupBy(*keys).agg(F.min_by(row, ordering).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in others]).select(*df.columns)


def mark_first(df: DataFrame, keys: Sequence[str], order_col: str, flag: str = "is_first") -> DataFrame:
    """Add boolean ``flag``: whether the row has the smallest ``order_col`` of its key.

    The smallest value per key is found with a map-side-combined aggregate and
    joined back; adaptive execution splits a skewed key on the large side.
    """
    firsts = df.groupBy(*keys).agg(F.min(order_col).alias("_first"))
    joined = df.join(firsts, on=list(keys), how="left")
    return joined.withColumn(flag, F.col(order_col) == F.col("_first")).drop("_first")


def new_rows(batch: DataFrame, existing: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` whose key does not occur in ``existing``."""
    if existing is None:
        return batch
    return batch.join(existing.select(*keys), on=list(keys), how="left_anti")


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        df = reader.parquet(path)
        df.schema  # resolves the listing
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err) \
                or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def append_new_rows(spark: SparkSession, batch: DataFrame, path: str, keys: Sequence[str],
                    order: Sequence[str | Column], partition_by: Sequence[str] = (),
                    schema=None, sort_within: Sequence[str] = ()) -> DataFrame:
    """Insert-if-absent: append the first row of each key that ``path`` lacks.

    Returns the lazy frame of rows to append; it reads ``path``, so evaluate it
    before, not after, the append if the rows themselves are needed. Safe for
    one writer at a time; running it again with the same batch adds nothing.
    ``sort_within`` orders rows inside each written file so Parquet row-group
    statistics let later key and range predicates skip data.
    """
    existing = read_if_exists(spark, path, schema)
    fresh = new_rows(first_per_key(batch, keys, order), existing, keys)
    if sort_within:
        fresh = fresh.sortWithinPartitions(*sort_within)
    writer = fresh.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return fresh


def append_refusals(spark: SparkSession, refused: DataFrame, path: str) -> None:
    """Append refused rows to the table at ``path``, but for those that an earlier load wrote there."""
    written = read_if_exists(spark, path, refused.schema)
    (refused if written is None else refused.exceptAll(written)).write.mode("append").parquet(path)


def split_checked(df: DataFrame, checks: Sequence[tuple[str, Column]],
                  reason: str = "reason") -> tuple[DataFrame, DataFrame]:
    """Split rows by ordered checks: the first failing check names the reason.

    ``checks`` is a list of (reason, failing-condition). Returns (accepted,
    rejected); rejected rows carry ``reason``. Both come from one scan.
    """
    expr = None
    for name, failing in checks:
        cond = F.coalesce(failing, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    tagged = df.withColumn(reason, expr if expr is not None else F.lit(None).cast("string"))
    return (tagged.filter(F.col(reason).isNull()).drop(reason),
            tagged.filter(F.col(reason).isNotNull()))


def with_parents(child: DataFrame, parent: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Child rows whose key exists in ``parent`` (a semi join)."""
    return child.join(parent.select(*keys).distinct(), on=list(keys), how="left_semi")


def orphans(child: DataFrame, parent: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Child rows whose key is missing from ``parent`` (an anti join)."""
    return child.join(parent.select(*keys), on=list(keys), how="left_anti")


def delete_keys(table: DataFrame, deleted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``table`` whose key is not among ``deleted`` keys."""
    return table.join(deleted.select(*keys), on=list(keys), how="left_anti")


REGISTER_KEY = ["station_id", "date_time"]


def merge_registers(spark: SparkSession, batch: DataFrame, path: str,
                    order: Sequence[str | Column], schema=None) -> DataFrame:
    """Insert-if-absent into the register table at ``path``: the first row per key wins.

    ``order`` is the batch's arrival order; keys already stored are skipped,
    within the batch the row that sorts first by ``order`` is kept. The table
    is partitioned by UTC ``month`` and sorted by key inside each file, so
    time-range queries prune partitions and row groups.
    """
    from milpa.functions.time import utc_month
    monthly = batch.withColumn("month", utc_month("date_time"))
    return append_new_rows(spark, monthly, path, REGISTER_KEY, order, partition_by=["month"],
                           sort_within=REGISTER_KEY)


def enforce_foreign_keys(child: DataFrame, parent: DataFrame, keys: Sequence[str]
                         ) -> tuple[DataFrame, DataFrame]:
    """(rows with a parent, orphan rows) of ``child`` for the key ``keys`` of ``parent``."""
    return with_parents(child, parent, keys), orphans(child, parent, keys)
