"""Physical plans: pushed filters, pruned columns, and Python only where it is needed."""

from __future__ import annotations

import pytest

from milpa.plans import catalog, images, stations

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonMapInArrow")


def _plan(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_range_and_station_reach_the_scan(spark, sf_small):
    df = stations.daily_avg_temp_precip(spark, sf_small, start="2023-01-01 00:00:00",
                                        end="2023-06-30 23:59:59", station_id=7)
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(date_time), IsNotNull(station_id), GreaterThanOrEqual(date_time" in plan
    assert "EqualTo(station_id,7)" in plan
    assert "ReadSchema: struct<station_id:int,date_time:timestamp,temperature:double,precipitation:double>" in plan


def test_listing_never_reads_bytes(spark, sf_small):
    plan = _plan(images.list_images(spark, sf_small, bucket="hot"))
    assert "ReadSchema: struct<object_key:string,bucket:string>" in plan
    assert "EqualTo(bucket,hot)" in plan
