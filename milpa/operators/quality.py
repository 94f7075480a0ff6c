"""Data-quality reports over the register table: gaps, coverage, anomalies, correlation.

Stations report every 15 minutes; outages leave gaps of hours or days and
some readings fall off the grid. These reports find both without gathering
a station into one task: the previous reading of each row comes from the
chunked prefix-maximum scan used by the live feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milpa.functions.time import time_bucket
from milpa.operators.live import prior_max
from milpa.schemas import MEASURES

READING_INTERVAL_MINUTES = 15
READINGS_PER_DAY = 24 * 60 // READING_INTERVAL_MINUTES


def register_gaps(registers: DataFrame, min_gap_minutes: int = READING_INTERVAL_MINUTES,
                  rows_per_chunk: int = 2_000_000) -> DataFrame:
    """Gaps longer than ``min_gap_minutes`` between consecutive readings of a station.

    One row per gap: station_id, gap_start (the reading before the gap),
    gap_end (the next reading), gap_minutes and missed_readings (times of
    the 15-minute grid strictly between the two). Repeated times count once.
    """
    times = registers.select("station_id", "date_time").filter(F.col("date_time").isNotNull())
    keyed = times.withColumn("_us", F.unix_micros("date_time"))
    scanned = prior_max(keyed, "station_id", "_us", "_us", out="_prev_us", rows_per_chunk=rows_per_chunk)
    minutes = (F.col("_us") - F.col("_prev_us")) / F.lit(60_000_000)
    gaps = scanned.filter(F.col("_prev_us").isNotNull() & (minutes > F.lit(min_gap_minutes)))
    slot = READING_INTERVAL_MINUTES * 60_000_000
    return gaps.select(
        "station_id", F.timestamp_micros("_prev_us").alias("gap_start"),
        F.col("date_time").alias("gap_end"), minutes.alias("gap_minutes"),
        (F.floor((F.col("_us") - 1) / F.lit(slot)) - F.floor(F.col("_prev_us") / F.lit(slot)))
        .cast("long").alias("missed_readings"),
    ).distinct()


def daily_coverage(registers: DataFrame) -> DataFrame:
    """Per station and UTC day: readings, distinct grid slots filled, off-grid readings, coverage.

    coverage is filled 15-minute slots over the 96 a full day has.
    """
    on_grid = (F.pmod(F.unix_micros("date_time"), F.lit(READING_INTERVAL_MINUTES * 60_000_000)) == 0)
    days = registers.groupBy(time_bucket("day", "date_time").alias("day"), "station_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct(F.when(on_grid, F.col("date_time"))).alias("grid_slots"),
        F.sum(F.when(~on_grid, 1).otherwise(0)).cast("long").alias("off_grid"))
    return days.withColumn("coverage", F.col("grid_slots") / F.lit(float(READINGS_PER_DAY)))


def _finite(value: Column) -> Column:
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def register_anomalies(registers: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Readings far outside their station's normal range for the hour of day.

    Each measure is judged by itself against the mean and sample standard deviation
    of its station and UTC hour over all dates; null, NaN and infinite values take no
    part. One row per value more than ``deviations`` standard deviations away.
    """
    hourly = registers.select("station_id", "date_time", F.floor(F.pmod(
        F.unix_micros("date_time"), F.lit(86_400_000_000)) / 3_600_000_000).alias("hour"),
        *[_finite(F.col(m)).alias(m) for m in MEASURES])
    # Equal values have no spread, whatever rounding leaves in the computed one.
    normal = hourly.groupBy("station_id", "hour").agg(*[
        F.struct(F.avg(m).alias("mean"), F.when(F.min(m) < F.max(m), F.stddev_samp(m)).alias("stddev"))
        .alias(f"normal_{m}") for m in MEASURES])
    values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value"), f"normal_{m}.mean",
                                f"normal_{m}.stddev") for m in MEASURES])
    far = F.filter(values, lambda v: F.abs(v["value"] - v["mean"]) > deviations * v["stddev"])
    found = hourly.join(normal, ["station_id", "hour"]).select("station_id", "date_time", F.inline(far))
    return found.withColumn("deviation", (F.col("value") - F.col("mean")) / F.col("stddev"))


def temperature_humidity_correlation(registers: DataFrame) -> DataFrame:
    """Pearson correlation of air temperature and relative humidity per station.

    Counts readings that have both measures; ``correlation`` is null where either
    never changes or is infinite.
    """
    t, h = F.col("temperature"), F.col("relative_humidity")
    both = registers.filter(t.isNotNull() & h.isNotNull() & ~F.isnan(t) & ~F.isnan(h))
    varied = (F.min(t) < F.max(t)) & (F.min(h) < F.max(h))
    # F.corr fails on measures without spread in ANSI mode.
    ratio = F.try_divide(F.covar_pop(t, h), F.stddev_pop(t) * F.stddev_pop(h))
    within = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio))
    return both.groupBy("station_id").agg(F.count(F.lit(1)).alias("readings"),
                                          F.when(varied & ~F.isnan(ratio), within).alias("correlation"))
