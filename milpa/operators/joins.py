"""Pruning of the large side of a join to the months that the other side holds."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milpa.functions.time import utc_date, utc_month


def _month_start(number: int) -> Column:
    return F.make_timestamp(F.lit(number // 12), F.lit(number % 12 + 1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def prune_to_months(large: DataFrame, batch: DataFrame, column: str) -> DataFrame:
    """Rows of ``large`` in the UTC months that ``column`` has in ``batch``.

    The months become literal ranges, one for each run of successive months, so Parquet
    statistics skip the rest of the large table before a join on ``column``. A single
    date far off adds its own month only. A month-partitioned table is also pruned by
    partition.
    """
    day = utc_date(column)
    held = (batch.select((F.year(day) * 12 + F.month(day) - 1).alias("number"), utc_month(column).alias("month"))
            .filter("number is not null").distinct().orderBy("number").collect())
    if not held:
        return large.limit(0)
    runs: list[list[int]] = []
    for number, _ in held:
        if not runs or number > runs[-1][1]:
            runs.append([number, number])
        runs[-1][1] = number + 1
    time = F.col(column)
    pruned = large.filter(reduce(or_, [(time >= _month_start(a)) & (time < _month_start(b)) for a, b in runs]))
    return pruned.filter(F.col("month").isin([month for _, month in held])) if "month" in large.columns else pruned
