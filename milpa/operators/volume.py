"""Capacity planning: table sizes, day-by-day growth and least-squares growth lines.

Row counts come from the tables themselves and byte sizes from the files
that hold them (``_metadata.file_size``), so no data column is read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milpa.functions.time import utc_date


def table_volume(tables: dict[str, DataFrame], paths: dict[str, str]) -> DataFrame:
    """One row per table: table_name, row_count (copies included), size_in_bytes of its Parquet files.

    Counts come from the files' footers and sizes from their listing, so no data page
    is read. ``paths`` tells where each table lies; an empty one has the size of its
    footers.
    """
    parts = []
    for name, df in tables.items():
        files = (df.sparkSession.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
                 .option("recursiveFileLookup", "true").load(paths[name]))
        none = F.lit(0).cast("long")
        parts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows",
                                                                    none.alias("bytes")))
        parts.append(files.select(F.lit(name).alias("table_name"), none.alias("rows"), F.col("length").alias("bytes")))
    return reduce(DataFrame.unionByName, parts).groupBy("table_name").agg(
        F.sum("rows").alias("row_count"), F.sum("bytes").alias("size_in_bytes"))


def growth_curve(registers: DataFrame) -> DataFrame:
    """Rows per UTC day with running totals of rows and of their stored bytes, in day order.

    Each row is charged its file's size divided by the file's row count, so
    cumulative_bytes is the stored size of the rows counted so far. The
    running totals are a window over one row per day.
    """
    # One row per file and day is all that leaves the scan.
    parts = (registers.groupBy(utc_date("date_time").alias("day"), F.col("_metadata.file_path").alias("f"),
                               F.col("_metadata.file_size").alias("s")).agg(F.count(F.lit(1)).alias("n")))
    file_rows = F.sum("n").over(Window.partitionBy("f"))
    charged = parts.withColumn("b", F.col("s") * F.col("n") / file_rows)
    days = charged.groupBy("day").agg(F.sum("n").alias("day_rows"), F.sum("b").alias("day_bytes"))
    ordered = Window.orderBy("day")
    running = ordered.rowsBetween(Window.unboundedPreceding, 0)
    return days.select(
        "day", (F.row_number().over(ordered) - 1).cast("int").alias("iteration"),
        F.col("day_rows").cast("long").alias("day_rows"),
        F.sum("day_rows").over(running).cast("long").alias("cumulative_rows"),
        F.round(F.sum("day_bytes").over(running)).cast("long").alias("cumulative_bytes"),
    ).orderBy("day")


def _line(y: str, x: str) -> Column:
    """Ordinary least squares y = slope * x + intercept, as a struct of points, slope and intercept.

    Null slope and intercept when x does not vary (for instance a single point).
    """
    y, x = F.col(y).cast("double"), F.col(x).cast("double")
    return F.struct(F.count(F.lit(1)).alias("points"), F.regr_slope(y, x).alias("slope"),
                    F.regr_intercept(y, x).alias("intercept"))


def growth_regression(curve: DataFrame) -> DataFrame:
    """Straight line of cumulative rows against the day iteration."""
    return curve.agg(_line("cumulative_rows", "iteration").alias("line")).select("line.*")


def growth_fits(curve: DataFrame) -> DataFrame:
    """The three growth lines: rows~iteration, size~iteration and rows~size."""
    lines = [("rows_by_iteration", "cumulative_rows", "iteration"),
             ("size_by_iteration", "cumulative_bytes", "iteration"),
             ("rows_by_size", "cumulative_rows", "cumulative_bytes")]
    fitted = curve.agg(*[_line(y, x).alias(name) for name, y, x in lines])
    return fitted.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("fit"), f"{name}.points", f"{name}.slope", f"{name}.intercept")
        for name, _, _ in lines])))
