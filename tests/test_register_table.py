"""The bucketed register table: new keys only, current rollups, repeated and broken loads."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from milpa.operators.loads import Load
from milpa.operators.register_table import RegisterTable
from milpa.plans import registers as jobs
from milpa.schemas import REGISTERS

UTC = dt.timezone.utc


def _readings(seed: int, count: int) -> list[tuple]:
    """Invented readings over five weeks, some of them null or NaN, at times that other seeds also have."""
    pick = random.Random(seed)
    start = dt.datetime(2024, 9, 28, tzinfo=UTC)
    times = pick.sample(range(0, 35 * 96), count)
    return [(pick.randint(1, 3), start + dt.timedelta(minutes=15 * t),
             *(pick.choice([None, float("nan"), *(pick.uniform(-5, 40) for _ in range(8))]) for _ in range(8)))
            for t in times]


def _computed(rows: list[tuple]) -> dict:
    """All rollups of distinct readings, from scratch."""
    groups = defaultdict(list)
    for row in rows:
        time = row[1]
        day = time.replace(hour=0, minute=0)
        for width, bucket in (("hour", time.replace(minute=0)), ("day", day), ("week", day - dt.timedelta(day.weekday()))):
            groups[width, row[0], bucket].append(row)

    def values(own, measure):
        at = REGISTERS.fieldNames().index(measure)
        return [r[at] for r in own if r[at] is not None and not math.isnan(r[at])]

    def mean(found):
        return sum(found) / len(found) if found else None

    return {key: (len(own), mean(t := values(own, "temperature")), max(t, default=None), min(t, default=None),
                  sum(p) if (p := values(own, "precipitation")) else None, max(values(own, "wind_speed"), default=None),
                  min(values(own, "radiation"), default=None), mean(values(own, "heat_index")))
            for key, own in groups.items()}


def _stored(rollups) -> dict:
    return {(r.width, r.station_id, r.bucket.astimezone(UTC) if r.bucket.tzinfo else r.bucket.replace(tzinfo=UTC)):
            tuple(r)[3:] for r in rollups.collect()}


def _same(got: dict, expected: dict) -> None:
    assert set(got) == set(expected)
    for key, values in expected.items():
        assert got[key] == tuple(v if v is None else pytest.approx(v) for v in values)


@pytest.fixture()
def utc_times(monkeypatch):
    """Makes collected times UTC, as the session's are."""
    import time
    monkeypatch.setenv("TZ", "UTC")
    time.tzset()
    yield
    monkeypatch.undo()
    time.tzset()


def test_rollups_stay_current_over_appends(spark, scratch, utc_times):
    table, known = RegisterTable(spark, scratch, buckets=4), {}
    loads = [_readings(seed, count) for seed, count in ((1, 900), (2, 300), (3, 40))]
    for rows in [*loads, loads[1]]:
        table.append(spark.createDataFrame(rows, REGISTERS))
        for row in rows:
            known.setdefault(row[:2], row)
        _same(_stored(table.rollups()), _computed(list(known.values())))
    assert table.rows().count() == len(known)
    table.close()
    again = RegisterTable(spark, scratch, buckets=4)
    assert again.append(spark.createDataFrame(loads[0], REGISTERS)).isEmpty()
    again.close()


def test_a_later_batch_moves_no_old_rows(spark, scratch):
    table = RegisterTable(spark, scratch, buckets=4)
    table.append(spark.createDataFrame(_readings(1, 500), REGISTERS))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = table.new_rows(spark.createDataFrame(_readings(2, 50), REGISTERS))._jdf.queryExecution().executedPlan()
        join = plan
        while "SortMergeJoin" not in join.nodeName():
            join = join.children().apply(0)
        new, old = (join.children().apply(side).toString() for side in (0, 1))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert "Exchange" in new and "Exchange" not in old and "Bucketed: true" in old
    table.close()


def test_a_load_that_stopped_can_run_again(spark, scratch, monkeypatch, utc_times):
    table, rows = RegisterTable(spark, scratch, buckets=2), _readings(5, 100)
    batch = spark.createDataFrame(rows, REGISTERS)
    for step in ("append", "finish"):
        with monkeypatch.context() as crash, pytest.raises(RuntimeError):
            def stop(*_):
                raise RuntimeError("stands for a crash")
            crash.setattr(Load, step, stop)
            table.append(batch)
        assert table.rows().isEmpty() and table.rollups().isEmpty()
    assert table.append(batch).count() == len(rows)
    _same(_stored(table.rollups()), _computed(rows))
    table.close()


def test_rollups_of_landed_reported_and_live_readings(spark, sf_small, utc_times):
    rows = [tuple(r)[:-1] for r in jobs.combined_registers(spark, sf_small).collect()]
    rows = [(r[0], r[1].replace(tzinfo=UTC), *r[2:]) for r in rows]
    _same(_stored(jobs.refresh_station_rollups(spark, sf_small)), _computed(rows))
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("registers_")]
