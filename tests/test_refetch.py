"""Planning of new image requests, and the listing of loose image files."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from compare import assert_same_rows
from milpa.operators import refetch
from milpa.operators.images import list_image_files
from milpa.plans import images as jobs
from milpa.schemas import IMAGE_INDEX, IMAGE_RESPONSES


def _request(pair, start, end):
    """A request made up for the test."""
    return (1, None, *pair, "n", start, end, 500, None)


def test_refetch_covers_missing_dates(spark):
    responses = spark.createDataFrame([
        _request((1, 1), "2024-01-20", "2024-01-01"), _request((1, 1), "2024-01-05", "2024-01-06"),
        _request((1, 2), "2024-01-01", "2024-02-30"), _request((1, 2), "2024-1-1", "2024-01-02"),
        _request((1, 2), None, "2024-01-02"), _request((9, 9), "2024-01-01", "2024-01-02"),
        _request((2, 1), "2024-02-28", "2024-03-01")], IMAGE_RESPONSES)
    products = spark.createDataFrame([(1, 1, "a"), (1, 2, None), (2, 1, "b")],
                                     "area_id int, product_id int, product_name string")
    index = spark.createDataFrame([(1, 1, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), "e"),
                                   (1, 1, dt.datetime(2024, 1, 14, tzinfo=dt.timezone.utc), "e")], IMAGE_INDEX)
    members = spark.createDataFrame([
        (2, 1, "20240229.tif", dt.date(2024, 2, 29), None), (2, 1, "20240301.tif", dt.date(2024, 3, 1), "bad_archive"),
        (2, 1, None, None, None)], "area_id int, product_id int, member string, image_date date, reason string")
    plan = refetch.plan_refetch(responses, products, index, members).collect()
    day = dt.date
    assert sorted(map(tuple, plan)) == [
        (1, 1, day(2024, 1, 2), day(2024, 1, 13), 12), (1, 1, day(2024, 1, 15), day(2024, 1, 20), 6),
        (2, 1, day(2024, 2, 28), day(2024, 3, 1), 2)]


@given(st.sets(st.integers(0, 200)))
def test_windows_hold_every_day_once(days):
    windows = refetch.request_windows(np.array(sorted(days), dtype=int))
    assert sum(size for _, _, size in windows) == len(days)
    assert all(b - a <= 12 and {a, b} <= days for a, b, _ in windows)
    assert all(second[0] > first[0] + 12 for first, second in zip(windows, windows[1:]))


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_loose_files_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(jobs.image_store_listing_by_prefix(spark, folder), folder, jobs.IMAGE_STORE_LISTING_BY_PREFIX_SQL)


def test_loose_file_keys(spark):
    root = "landing/imagenes_sueltas/"
    keys = ["hot/a/b/2024-02-29.tif", "hot/a/b/2023-02-29.tif", "cold/a/2024-01-01.tif", "cold/x.tif",
            "hot/a/b/2024-01-01/y.tif", "hot/ab/c/2024-01-01 (copia).tif"]
    files = spark.createDataFrame([(root + key, 0) for key in keys], "path string, length long")
    day = dt.date
    rows = [("cold", "a/2024-01-01.tif", "a", None, None), ("cold", "x.tif", None, None, None),
            ("hot", "a/b/2023-02-29.tif", "a", "b", None), ("hot", "a/b/2024-01-01/y.tif", "a", "b", day(2024, 1, 1)),
            ("hot", "a/b/2024-02-29.tif", "a", "b", day(2024, 2, 29)),
            ("hot", "ab/c/2024-01-01 (copia).tif", "ab", "c", None)]
    assert sorted((tuple(r)[:5] for r in list_image_files(files).collect()), key=str) == rows
    assert list_image_files(files, bucket="hot", area_name="a").count() == 3
    assert list_image_files(files, area_name="a", product_name="b").count() == 3
