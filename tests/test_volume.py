"""Table volume, growth curve and growth lines."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from compare import assert_same_rows
from milpa.operators import volume as vol
from milpa.plans import volume as jobs


def test_table_volume(spark, sf_mid):
    rows = {r.table_name: r for r in jobs.table_volume(spark, sf_mid).collect()}
    assert set(rows) == set(jobs.VOLUME_TABLES)
    for name, r in rows.items():
        path = os.path.join(sf_mid, f"{name}.parquet")
        assert r.row_count == pq.ParquetFile(path).metadata.num_rows
        assert r.size_in_bytes == os.path.getsize(path) > 0


def test_empty_table_has_the_size_of_its_footer(spark, scratch):
    spark.range(0).coalesce(1).write.parquet(f"{scratch}/none")
    (row,) = vol.table_volume({"none": spark.read.parquet(f"{scratch}/none")}, {"none": f"{scratch}/none"}).collect()
    assert row.row_count == 0 and row.size_in_bytes > 0


def test_growth_curve_matches_plain_count(spark, sf_mid):
    path = os.path.join(sf_mid, "station_registers.parquet")
    times = pq.read_table(path, columns=["date_time"]).column(0).to_pylist()
    days = {}
    for t in times:
        d = t.astimezone(dt.timezone.utc).date()
        days[d] = days.get(d, 0) + 1
    size, total = os.path.getsize(path), len(times)
    got = jobs.growth_curve(spark, sf_mid).collect()
    running = 0
    for i, (day, row) in enumerate(zip(sorted(days), got)):
        running += days[day]
        assert (row.day, row.iteration, row.day_rows, row.cumulative_rows) == (day, i, days[day], running)
        assert abs(row.cumulative_bytes - running * size / total) <= 1
    assert len(got) == len(days)


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_regression_matches_sql_and_polyfit(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(jobs.growth_regression(spark, folder), folder, jobs.GROWTH_REGRESSION_SQL)
    curve = jobs.growth_curve(spark, folder).collect()
    x = np.array([r.iteration for r in curve], float)
    fits = {r.fit: r for r in jobs.growth_fits(spark, folder).collect()}
    for name, y, xs in [("rows_by_iteration", [r.cumulative_rows for r in curve], x),
                        ("size_by_iteration", [r.cumulative_bytes for r in curve], x),
                        ("rows_by_size", [r.cumulative_rows for r in curve],
                         np.array([r.cumulative_bytes for r in curve], float))]:
        slope, intercept = np.polyfit(xs, np.array(y, float), 1)
        assert fits[name].points == len(curve)
        assert fits[name].slope == pytest.approx(slope, rel=1e-6)
        assert fits[name].intercept == pytest.approx(intercept, rel=1e-6, abs=1e-6)


def test_single_point_has_no_line(spark):
    curve = spark.createDataFrame([(0, 10)], "iteration int, cumulative_rows long")
    row = vol.growth_regression(curve).first()
    assert row.points == 1 and row.slope is None and row.intercept is None
