"""The streaming live ingest equals its batch form across batches and a restart."""

from __future__ import annotations

import os
import shutil
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import rows_of_spark
from milpa.operators import live
from milpa.plans import live as jobs
from milpa.plans.stations import station_table
from milpa.sources.tables import read_table
from milpa.streaming import live as streaming


def _land(folder: str, landing: str, parts: int) -> list[str]:
    """Split the message table into ``parts`` files in seq order, in a staging folder.

    Redelivered copies of the first rows are added to the last file, so some
    copies arrive a batch late.
    """
    table = pq.read_table(os.path.join(folder, "station_messages.parquet"))
    table = table.sort_by("seq")
    os.makedirs(landing)
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        chunk = table.slice(i * step, step)
        if i == parts - 1:
            chunk = pa.concat_tables([chunk, table.slice(0, 25)])
        path = os.path.join(landing, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        stamp = time.time() - 1000 + i
        os.utime(path, (stamp, stamp))
        files.append(path)
    return files


def _sorted(df):
    return sorted(rows_of_spark(df), key=str)


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_stream_restart_equals_batch(spark, request, which, scratch):
    folder = request.getfixturevalue(which)
    staged = _land(folder, os.path.join(scratch, "staged"), 6)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    stations = station_table(spark, folder)
    registers = read_table(spark, folder, "station_registers")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    fout, fck = os.path.join(scratch, "fout"), os.path.join(scratch, "fck")
    for group in (staged[:3], staged[3:]):
        for path in group:
            shutil.copy2(path, landing)
        streaming.start_ingest(spark, landing, stations, registers, out, ck,
                               max_files_per_trigger=1).awaitTermination()
        streaming.start_freshness(spark, landing, fout, fck, max_files_per_trigger=2).awaitTermination()

    messages = spark.read.parquet(landing)
    appended, refused = live.ingest_batch(messages, stations, registers)
    parsed = live.parse_messages(messages)
    assert _sorted(streaming.appended_rows(spark, out)) == _sorted(appended)
    assert _sorted(streaming.rejected_rows(spark, out)) == _sorted(refused)
    assert _sorted(streaming.passing_rows(spark, out)) == _sorted(live.keep_newer_readings(parsed))
    assert _sorted(streaming.hourly_avg_temp(spark, out)) == _sorted(live.hourly_avg_temp(appended))
    assert _sorted(streaming.freshness_state(spark, fout)) == _sorted(live.station_freshness(parsed))
    batches = {int(n.split("=")[1]) for n in os.listdir(os.path.join(out, "appended"))}
    assert len(batches) >= 6


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_files_in_any_order_are_read_in_bounded_batches_by_seq(spark, request, which, scratch):
    folder = request.getfixturevalue(which)
    table = pq.read_table(os.path.join(folder, "station_messages.parquet"))
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)

    def land(part: pa.Table, name: str) -> None:
        """Three files, each with every third message, so that all span the same seq range."""
        for i in range(3):
            pq.write_table(part.take(list(range(2 - i, part.num_rows, 3))), os.path.join(landing, f"{name}-{i}.parquet"))

    seqs = sorted(table["seq"].to_pylist())
    middle = seqs[len(seqs) // 2]
    early = [seq <= middle for seq in table["seq"].to_pylist()]
    stations, registers = station_table(spark, folder), read_table(spark, folder, "station_registers")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    for name, rows in (("a", early), ("b", [not e for e in early])):
        land(table.filter(pa.array(rows)), name)
        streaming.ingest_landed(spark, landing, stations, registers, out, ck, rows_per_batch=-(-len(seqs) // 4))

    messages = spark.read.parquet(landing)
    appended, refused = live.ingest_batch(messages, stations, registers)
    assert _sorted(streaming.appended_rows(spark, out)) == _sorted(appended)
    assert _sorted(streaming.rejected_rows(spark, out)) == _sorted(refused)
    passing = spark.read.parquet(os.path.join(out, "passing")).groupBy("batch_id").agg(
        F.min("seq").alias("first"), F.max("seq").alias("last")).orderBy("batch_id").collect()
    assert len(os.listdir(os.path.join(out, "marks"))) >= 4
    assert all(a.last < b.first for a, b in zip(passing, passing[1:]))


def test_ranges_hold_about_the_rows_asked_for(spark):
    # Consecutive numbers, a stray one far away, and one message delivered 50 times.
    messages = spark.createDataFrame([(i,) for i in [*range(1000), 10**12, *[7] * 50]], "seq bigint")
    borders = streaming.seq_borders(messages, 100)
    sizes = [messages.filter(f"seq > {a} AND seq <= {b}").count() for a, b in zip(borders, borders[1:])]
    assert sum(sizes) == 1051 and max(sizes) <= 150
    assert streaming.seq_borders(messages.limit(0), 100) == []


def test_rerun_adds_nothing(spark, sf_mid, scratch):
    landing = os.path.join(scratch, "landing")
    _land(sf_mid, landing, 2)
    stations = station_table(spark, sf_mid)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    streaming.start_ingest(spark, landing, stations, None, out, ck).awaitTermination()
    first = streaming.appended_rows(spark, out).count()
    streaming.start_ingest(spark, landing, stations, None, out, ck).awaitTermination()
    assert streaming.appended_rows(spark, out).count() == first


def test_registered_jobs_equal_batch(spark, sf_mid):
    appended, refused = jobs.ingest_batch(spark, sf_mid)
    assert _sorted(jobs.ingest_live_messages(spark, sf_mid)) == _sorted(appended)
    assert _sorted(jobs.rejected_messages(spark, sf_mid)) == _sorted(refused)
    assert _sorted(jobs.live_hourly_avg_temp(spark, sf_mid)) == _sorted(live.hourly_avg_temp(appended))


def test_every_seq_accounted_once(spark, sf_mid):
    messages = read_table(spark, sf_mid, "station_messages")
    parsed = live.parse_messages(messages)
    scanned = live.freshness(parsed)
    appended, refused = jobs.ingest_batch(spark, sf_mid)
    seqs = {r.seq for r in messages.select("seq").distinct().collect()}
    refused_seqs = [r.seq for r in refused.collect()]
    assert len(refused_seqs) == len(set(refused_seqs))
    passing = scanned.filter("passed").select("seq", "station_id", "date_time", "status")
    appended_seqs = {r.seq for r in passing.join(appended.select("station_id", "date_time"),
                                                 ["station_id", "date_time"]).collect()}
    silent = {r.seq for r in scanned.filter("status = 'empty' OR NOT coalesce(passed, true)")
              .select("seq").collect()} - appended_seqs - set(refused_seqs)
    assert appended_seqs | set(refused_seqs) | silent == seqs
    assert not appended_seqs & set(refused_seqs)


@settings(max_examples=3, deadline=None)
@given(parts=st.integers(1, 5), stop_after=st.integers(0, 5), per_trigger=st.integers(1, 3))
def test_any_split_and_restart_equals_batch(spark, sf_small, tmp_path_factory, parts, stop_after,
                                             per_trigger):
    scratch = str(tmp_path_factory.mktemp("split"))
    staged = _land(sf_small, os.path.join(scratch, "staged"), parts)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    stations = station_table(spark, sf_small)
    registers = read_table(spark, sf_small, "station_registers")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    cut = min(stop_after, len(staged))
    for group in (staged[:cut], staged[cut:]):
        for path in group:
            shutil.copy2(path, landing)
        streaming.start_ingest(spark, landing, stations, registers, out, ck,
                               max_files_per_trigger=per_trigger).awaitTermination()
    messages = spark.read.parquet(landing)
    appended, refused = live.ingest_batch(messages, stations, registers)
    assert _sorted(streaming.appended_rows(spark, out)) == _sorted(appended)
    assert _sorted(streaming.rejected_rows(spark, out)) == _sorted(refused)


def test_register_table_includes_appended_rows(spark, sf_small, scratch):
    from milpa.operators import stations as st
    from milpa.plans.stations import register_table
    landing = os.path.join(scratch, "landing")
    _land(sf_small, landing, 2)
    stations = station_table(spark, sf_small)
    registers = read_table(spark, sf_small, "station_registers")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    streaming.start_ingest(spark, landing, stations, registers, out, ck).awaitTermination()
    table = register_table(spark, sf_small, [os.path.join(out, "appended"), os.path.join(scratch, "none")])
    added = streaming.appended_rows(spark, out).count()
    assert table.count() == registers.count() + added
    assert table.select("station_id", "date_time").distinct().count() == table.count()
    assert st.daily_avg_temp_precip(table, None, None).count() >= st.daily_avg_temp_precip(registers, None, None).count()
