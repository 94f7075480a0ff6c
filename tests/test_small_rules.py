"""Hand-made rows with their expected results for small rules."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark
from milpa.functions.time import as_timestamp
from milpa.operators import live, quality, stations
from milpa.operators.catalog import image_download_urls
from milpa.plans import live as live_jobs
from milpa.plans import registers as register_jobs
from milpa.plans import reports as report_jobs
from milpa.schemas import REGISTERS
from milpa.sources.files import read_station_catalog

UTC = dt.timezone.utc


def _registers(spark, rows):
    empty = [None] * 8
    return spark.createDataFrame([(1, t, *(m or empty)) for t, m in rows], REGISTERS)


@pytest.mark.parametrize("body, status", [
    ('{"fecha": "01-10 00:00", "lecturas": {"temperatura": 1}}', "ok"),
    ('{"fecha": "01-10 00:00", "lecturas": {"temperatura": 1}} more', "unparseable"),
    ('{"fecha": "01-10 00:00", "lecturas": {"temperatura": 1}}]', "unparseable"),
    ("{'fecha': '01-10 00:00', 'lecturas': {'temperatura': 1}}", "unparseable"),
    ('{"fecha": "01-10 00:00", "lecturas": {"temperatura": NaN}}', "unparseable"),
    ('{"fecha": "01-10 00:00"}, {"fecha": "01-10 00:00"}', "unparseable"),
    ('{"x": 1, "x": 2}', "empty"), ('{"fecha": "01-10 00:00\\n", "lecturas": {"temperatura": 1}}', "bad_time"),
    ("", "unparseable"), ("null", "empty"), ("5", "empty"), ("[1, 2]", "empty"), ("{}", "empty"), (None, "empty"),
])
def test_only_whole_json_counts(spark, body, status):
    """The bodies are made up, some of them broken on purpose."""
    row = [(1, 1, dt.datetime(2024, 10, 2, tzinfo=UTC), body)]
    messages = spark.createDataFrame(row, "seq long, station_id int, received_at timestamp, body string")
    assert live.parse_messages(messages).first().status == status


def test_download_link_needs_a_whole_json_object(spark):
    body = '{"download_link": "https://host/file/d/ID7/view"}'
    rows = [(1, 1, 1, 200, body), (2, 1, 1, 200, body + " x")]
    got = image_download_urls(spark.createDataFrame(
        rows, "request_id long, area_id int, product_id int, status int, body string")).collect()
    assert [(r.request_id, r.file_id) for r in got] == [(1, "ID7")]


@pytest.mark.parametrize("text, micros", [
    ("2024-10-01T00:00:00-06:00", 1727762400000000), ("2024-10-01 00:00:00.25", 1727740800250000),
    ("2024-10-01", 1727740800000000), ("2024-10-01T00:00:00Z", 1727740800000000)])
def test_text_bounds_keep_offset_and_fraction(spark, text, micros):
    assert spark.range(1).select(F.unix_micros(as_timestamp(text))).first()[0] == micros


def test_missed_slots_lie_between_readings(spark):
    at = lambda h, m: dt.datetime(2024, 5, 1, h, m, tzinfo=UTC)
    rows = _registers(spark, [(at(10, 14), None), (at(10, 31), None), (at(11, 0), None), (at(11, 15), None)])
    got = sorted((r.gap_minutes, r.missed_readings) for r in quality.register_gaps(rows).collect())
    assert got == [(17, 2), (29, 1)]


def test_newest_row_keeps_its_nulls(spark):
    rows = _registers(spark, [(dt.datetime(2024, 5, 1, tzinfo=UTC), [1.0] * 8),
                              (dt.datetime(2024, 5, 2, tzinfo=UTC), [None, 2.0, 2.0, float("nan"), 3.0, 2.0, 2.0, 2.0])])
    newest = stations.last_values(rows)
    assert tuple(newest.first()) == (1, None, 3.0, None)
    assert "SortAggregate" not in newest._jdf.queryExecution().toString()


def test_last_day_starts_a_day_before_the_reference(spark):
    times = [dt.datetime(2024, 5, 1, 11, 59, tzinfo=UTC), dt.datetime(2024, 5, 1, 12, tzinfo=UTC),
             dt.datetime(2024, 5, 3, tzinfo=UTC)]
    rows = _registers(spark, [(t, [float(i)] * 8) for i, t in enumerate(times)])
    got = stations.hourly_avg_temp_last_day(rows, "2024-05-02T12:00:00").collect()
    assert [r.avg_temp for r in got] == [2.0, 1.0]
    assert stations.hourly_avg_temp_last_day(rows).count() == 0


def test_entries_are_numbered_over_files(spark, scratch):
    for name, ids in (("b", [3, 4]), ("a", [1, 2])):
        with open(os.path.join(scratch, f"{name}.json"), "w") as file:
            file.write("[" + ",".join(f'{{"station_id": {i}}}' for i in ids) + "]")
    got = read_station_catalog(spark, scratch).orderBy("entry_no").collect()
    assert [(int(r.station_id), r.entry_no) for r in got] == [(1, 1), (2, 2), (3, 3), (4, 4)]


def _as_parts(folder: str, out: str, parts: int) -> str:
    """The tables of ``folder``, with the messages as a folder of ``parts`` files in no seq order."""
    for name in os.listdir(folder):
        if name != "station_messages.parquet":
            os.symlink(os.path.join(folder, name), os.path.join(out, name))
    table = pq.read_table(os.path.join(folder, "station_messages.parquet"))
    os.makedirs(target := os.path.join(out, "station_messages.parquet"))
    for i in range(parts):
        own = [n for n in range(table.num_rows) if n * 7 % parts == i]
        pq.write_table(table.take(own), os.path.join(target, f"part-{i}.parquet"))
    return out


def test_ingest_reads_a_table_of_part_files_and_later_messages(spark, sf_small, scratch):
    jobs = (live_jobs.keep_newer_readings, live_jobs.ingest_live_messages, live_jobs.rejected_messages,
            live_jobs.live_hourly_avg_temp)
    folder = _as_parts(sf_small, scratch, 3)
    expected = [sorted(rows_of_spark(job(spark, sf_small)), key=str) for job in jobs]
    assert all(expected)
    assert [sorted(rows_of_spark(job(spark, folder)), key=str) for job in jobs] == expected
    path = os.path.join(folder, "station_messages.parquet", "part-2.parquet")
    last = pq.read_table(path).slice(0, 1).to_pylist()[0]
    received = dt.datetime(2026, 1, 2, tzinfo=UTC)
    later = last | {"seq": 2**60, "received_at": received,
                    "station_id": live_jobs.station_table(spark, folder).first().station_id,
                    "body": '{"fecha": "01-01 00:00", "lecturas": {"temperatura": 1}}'}
    pq.write_table(pa.Table.from_pylist([later], pq.read_schema(path)), path.replace("part-2", "part-3"))
    assert live_jobs.ingest_live_messages(spark, folder).count() == len(expected[1]) + 1


def test_backfill_writes_once_and_rollups_see_it(spark, sf_small, scratch):
    reports, entries = report_jobs._inputs(spark, sf_small)
    # One made-up row of a station that does not exist, so that there is something to refuse.
    reports = reports.unionByName(reports.limit(1).withColumns({"estacion": F.lit("nowhere"), "row_no": F.lit(-1)}))
    landed = spark.read.schema(REGISTERS).parquet(os.path.join(sf_small, "station_registers.parquet"))
    table, refused = os.path.join(scratch, "table"), os.path.join(scratch, "refused")
    added = report_jobs.backfill_into(spark, reports, entries, table, refused, landed).count()
    sizes = spark.read.parquet(table).count(), spark.read.parquet(refused).count()
    assert sizes[0] == added > 0 and sizes[1] >= 1
    assert report_jobs.backfill_into(spark, reports, entries, table, refused, landed).count() == 0
    assert (spark.read.parquet(table).count(), spark.read.parquet(refused).count()) == sizes
    combined = register_jobs.combined_registers(spark, sf_small)
    counts = dict(combined.groupBy("source").count().collect())
    assert counts["table"] == landed.count() and counts["report"] == added and counts["live"] > 0
    assert combined.select("station_id", "date_time").distinct().count() == combined.count()
    days = stations.daily_avg_temp_precip(combined, None, None).count()
    assert days > stations.daily_avg_temp_precip(landed, None, None).count()
