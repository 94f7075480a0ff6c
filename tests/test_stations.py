"""Station table and register rollups against DuckDB, plus edge cases."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from milpa.functions.time import time_bucket
from milpa.operators import stations as st
from milpa.plans import stations as jobs
from milpa.schemas import REGISTERS, WEATHER_STATIONS

UTC = dt.timezone.utc

CASES = [
    (jobs.station_lookup, jobs.STATION_LOOKUP_SQL, False),
    (jobs.rejected_station_entries, jobs.REJECTED_STATION_ENTRIES_SQL, False),
    (jobs.registers_in_range, jobs.REGISTERS_IN_RANGE_SQL, True),
    (jobs.daily_avg_temp_precip, jobs.DAILY_AVG_TEMP_PRECIP_SQL, True),
    (jobs.hourly_avg_temp_last_day, jobs.HOURLY_AVG_TEMP_LAST_DAY_SQL, True),
    (jobs.daily_extremes, jobs.DAILY_EXTREMES_SQL, True),
    (jobs.weekly_precipitation, jobs.WEEKLY_PRECIPITATION_SQL, True),
    (jobs.hourly_station_comparison, jobs.HOURLY_STATION_COMPARISON_SQL, True),
    (jobs.hourly_heat_index, jobs.HOURLY_HEAT_INDEX_SQL, True),
    (jobs.last_values, jobs.LAST_VALUES_SQL, False),
    (jobs.last_registers, jobs.LAST_REGISTERS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql, ordered):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql, ordered=ordered)


def _t(*a):
    return dt.datetime(*a, tzinfo=UTC)


def _reg(spark, rows):
    full = [(s, t, *(list(m) + [None] * (8 - len(m)))) for s, t, *m in
            [(r[0], r[1], *r[2:]) for r in rows]]
    return spark.createDataFrame(full, REGISTERS)


def test_range_ends_inclusive(spark):
    regs = _reg(spark, [(1, _t(2024, 1, 1, 0, 0), 1.0), (1, _t(2024, 1, 1, 1, 0), 2.0),
                        (1, _t(2024, 1, 1, 2, 0), 3.0)])
    out = st.registers_in_range(regs, "2024-01-01 00:00:00", "2024-01-01 01:00:00").collect()
    assert [r.temperature for r in out] == [1.0, 2.0]
    with pytest.raises(ValueError):
        st.registers_in_range(regs, "2024-01-02", "2024-01-01")


def test_week_starts_monday_any_zone(spark):
    df = spark.createDataFrame([(_t(2024, 10, 1, 5, 0),)], "ts timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Guatemala")
        got = df.select(F.unix_micros(time_bucket("week", "ts")).alias("u")).first().u
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == int(_t(2024, 9, 30).timestamp() * 1_000_000)


def test_all_null_precip_is_null_and_nan_skipped(spark):
    regs = _reg(spark, [(1, _t(2024, 1, 1, 0, 0), 1.0, None, None, None),
                        (1, _t(2024, 1, 1, 1, 0), float("nan"), None, None, None)])
    row = st.daily_avg_temp_precip(regs, None, None).first()
    assert row.avg_temp == 1.0 and row.total_precip is None


def test_last_day_keeps_rows_after_as_of(spark):
    regs = _reg(spark, [(1, _t(2024, 1, 2, 13, 0), 5.0), (1, _t(2024, 1, 1, 11, 59), 9.0)])
    out = st.hourly_avg_temp_last_day(regs, "2024-01-02 12:00:00").collect()
    assert [(r.bucket.hour, r.avg_temp) for r in out] == [(13, 5.0)]


def test_newest_null_stays_null(spark):
    regs = _reg(spark, [(1, _t(2024, 1, 1, 0, 0), 4.0, None, None, 1.0),
                        (1, _t(2024, 1, 1, 1, 0), None, None, None, 2.0)])
    lv = st.last_values(regs).first()
    lr = st.last_registers(regs).first()
    assert lv.last_temp is None and lv.last_precip == 2.0
    assert lr.date_time.hour == 1 and lr.last_temp is None


def test_station_load_rules(spark):
    # Station entries made up for the test.
    rows = [
        (7, 1, "Uno", 14.0, -91.0, 12.9, "Alto"),
        (7, 2, "Uno otra", 14.0, -91.0, 99.0, "Alto"),
        (8, 3, "x" * 257, 14.0, -91.0, 5.0, None),
        (8, 4, None, 14.0, -91.0, -3.7, None),
        (9, 5, "Sin altura", 14.0, -91.0, None, "Bajo"),
    ]
    entries = spark.createDataFrame(rows, WEATHER_STATIONS)
    table = {r.station_id: r for r in st.station_table(entries).collect()}
    assert table[7].altitude == 12 and table[7].name == "Uno"
    assert table[8].altitude == -3 and table[8].name is None
    assert 9 not in table
    rejected = {r.entry_no: r.reason for r in st.rejected_station_entries(entries).collect()}
    assert rejected == {2: "duplicate_id", 3: "too_long", 5: "null_field"}
    assert st.station_lookup(st.station_table(entries), 12345).count() == 0


def test_load_twice_changes_nothing(spark, sf_mid, scratch):
    from milpa.sources.tables import read_table
    entries = read_table(spark, sf_mid, "weather_stations")
    first = jobs.load_stations_into(spark, entries, f"{scratch}/t", f"{scratch}/r1")
    before = sorted(first.collect())
    again = jobs.load_stations_into(spark, entries, f"{scratch}/t", f"{scratch}/r2")
    assert sorted(again.collect()) == before
    assert len(before) == len({r.station_id for r in before})
    kept = spark.read.parquet(f"{scratch}/r1").count()
    assert kept + len(before) == entries.count()


def test_load_station_catalog_job(spark, sf_mid):
    from compare import assert_same_rows
    assert_same_rows(jobs.load_station_catalog(spark, sf_mid), sf_mid, jobs.STATION_LOOKUP_SQL)


def test_merge_registers_first_write_wins(spark, scratch):
    from milpa.operators.tables import enforce_foreign_keys, merge_registers
    rows = [(1, _t(2024, 1, 1, 0, 0), 1.0), (1, _t(2024, 1, 1, 0, 0), 2.0), (2, _t(2024, 1, 1), 3.0)]
    batch = _reg(spark, rows).withColumn("arrival", F.monotonically_increasing_id())
    path = f"{scratch}/regs"
    merge_registers(spark, batch.filter("temperature = 1.0").drop("arrival"), path, ["date_time"])
    merge_registers(spark, batch.drop("arrival"), path, ["temperature"])
    stored = sorted((r.station_id, r.temperature) for r in spark.read.parquet(path).collect())
    assert stored == [(1, 1.0), (2, 3.0)]
    merge_registers(spark, batch.drop("arrival"), path, ["temperature"])
    assert spark.read.parquet(path).count() == 2
    stations = spark.createDataFrame([(1,)], "station_id int")
    kept, orphaned = enforce_foreign_keys(spark.read.parquet(path), stations, ["station_id"])
    assert [r.station_id for r in kept.collect()] == [1]
    assert [r.station_id for r in orphaned.collect()] == [2]


def test_month_partitions_are_pruned(spark, scratch):
    from milpa.operators.tables import merge_registers
    rows = [(1, _t(2024, m, 5, 12, 0), float(m)) for m in (1, 2, 3)]
    path = f"{scratch}/monthly"
    merge_registers(spark, _reg(spark, rows), path, ["date_time"])
    table = spark.read.parquet(path)
    assert sorted(r.month for r in table.select("month").distinct().collect()) == ["2024-01", "2024-02", "2024-03"]
    query = st.daily_avg_temp_precip(table, "2024-02-01 00:00:00", "2024-02-29 23:59:59")
    plan = query._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan and "2024-02" in plan
    assert [r.avg_temp for r in query.collect()] == [2.0]
    in_range = st.registers_in_range(table, "2024-01-01 00:00:00", "2024-03-31 00:00:00")
    assert in_range.columns == REGISTERS.fieldNames() and in_range.count() == 3


def test_station_lists_load_once(spark, scratch):
    # Invented lists: text numbers, a repeated station, refused entries, and files that are no arrays.
    files = {"b.json": [{"station_id": 1, "latitude": 9, "longitude": 9, "altitude": 9},
                        {"station_id": 4, "name": "n" * 257, "latitude": 1, "longitude": 1, "altitude": 1}],
             "a.json": [{"station_id": "1", "latitude": 1, "longitude": 1, "altitude": 1},
                        {"station_id": 1, "name": " Ñandú ", "latitude": "14.5", "longitude": -90, "altitude": -7.9},
                        {"station_id": 2, "latitude": "s/d", "longitude": 1, "altitude": 1}, 5],
             "c.json": [], "d.json": {"station_id": 3}}
    rows = [(path, json.dumps(content).encode()) for path, content in files.items()]
    rows += [("e.json", b'[{"station_id": 5'), ("f.json", None)]
    df = spark.createDataFrame(rows, "path string, content binary")
    for _ in range(2):
        table = jobs.load_station_lists_into(spark, df, f"{scratch}/stations", f"{scratch}/rejected")
        assert [tuple(r) for r in table.collect()] == [(1, " Ñandú ", 14.5, -90.0, -7, None, "a.json", 2)]
        refused = sorted(map(tuple, spark.read.parquet(f"{scratch}/rejected").collect()), key=str)
        assert refused == [("a.json", 1, "null_field"), ("a.json", 3, "null_field"), ("a.json", 4, "null_field"),
                           ("b.json", 2, "too_long"), ("d.json", None, "bad_file"), ("e.json", None, "bad_file"),
                           ("f.json", None, "bad_file")]
