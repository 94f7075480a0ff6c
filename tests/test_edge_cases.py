"""Edge cases of the parsing, freshness, tier and archive rules."""

from __future__ import annotations

import datetime as dt
import io
import json
import zipfile

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from milpa.functions.images import member_date, storage_tier
from milpa.operators import images as im
from milpa.operators import live
from milpa.schemas import AREA_PRODUCTS, AREAS, IMAGE_ARCHIVES, STATION_MESSAGES

UTC = dt.timezone.utc
# Readings, messages and archives below are made up for the tests.
READINGS = {"temperatura": "20.5", "radiacion": 0, "humedad_relativa": "90", "precipitacion": 0.0,
            "velocidad_viento": 1, "mojadura": 2, "direccion_viento": 10, "indice_calor": "21"}


def _t(*a):
    return dt.datetime(*a, tzinfo=UTC)


def _msg(seq, station, received, fecha, lecturas=READINGS, raw=None):
    body = raw if raw is not None else json.dumps({"fecha": fecha, "lecturas": lecturas})
    return (seq, station, received, body)


def _parse(spark, rows):
    df = spark.createDataFrame(rows, STATION_MESSAGES)
    return {r.seq: r for r in live.parse_messages(df).collect()}


def _naive(t):
    return t.astimezone(UTC).replace(tzinfo=None)


def test_year_inference(spark):
    got = _parse(spark, [
        _msg(1, 1, _t(2025, 1, 1, 0, 5), "31-12 23:45"),
        _msg(2, 1, _t(2024, 6, 1), "02-03 10:00"),
        _msg(3, 1, _t(2025, 3, 1), "29-02 10:00"),
        _msg(4, 1, _t(2024, 1, 15), "29-02 10:00"),
        _msg(5, 1, _t(2024, 6, 1), "2024-05-01 10:00"),
        _msg(6, 1, _t(2024, 6, 1), ""),
    ])
    assert got[1].date_time.replace(tzinfo=None) == dt.datetime(2024, 12, 31, 23, 45)
    assert got[2].date_time.replace(tzinfo=None) == dt.datetime(2024, 3, 2, 10, 0)
    assert all(got[i].status == "bad_time" and got[i].date_time is None for i in (3, 4, 5, 6))


def test_reading_coercion_and_empty_bodies(spark):
    absent = {k: v for k, v in READINGS.items() if k != "mojadura"}
    got = _parse(spark, [
        _msg(1, 1, _t(2024, 6, 1), "01-06 00:00", absent),
        _msg(2, 1, _t(2024, 6, 1), "01-06 00:00", {**READINGS, "temperatura": "2.5"}),
        _msg(3, 1, _t(2024, 6, 1), "01-06 00:00", {**READINGS, "temperatura": None}),
        _msg(4, 1, _t(2024, 6, 1), "01-06 00:00", {**READINGS, "temperatura": "x"}),
        _msg(5, 1, _t(2024, 6, 1), "01-06 00:00", {**READINGS, "temperatura": "13,7"}),
        _msg(6, 1, _t(2024, 6, 1), "01-06 00:00", {}),
        _msg(7, 1, _t(2024, 6, 1), "01-06 00:00", []),
        _msg(8, 1, _t(2024, 6, 1), "01-06 00:00", None),
        _msg(9, 1, _t(2024, 6, 1), None, raw='{"fecha": "01-06 00:00", "lecturas": {"tempera'),
        (10, 1, _t(2024, 6, 1), None),
        _msg(11, 1, _t(2024, 6, 1), "01-06 00:00", {**READINGS, "eto": "x"}),
    ])
    assert got[1].status == "ok" and got[1].wetness == 0.0
    assert got[2].temperature == 2.5
    assert [got[i].status for i in (3, 4, 5)] == ["bad_reading"] * 3
    assert got[3].date_time is not None and got[3].temperature is None
    assert [got[i].status for i in (6, 7, 8, 10)] == ["empty"] * 4
    assert got[9].status == "unparseable"
    assert got[11].status == "ok"


def test_freshness_sequence(spark):
    rows = [_msg(i, 1, _t(2024, 6, 1, 12), f"01-06 {hm}")
            for i, hm in enumerate(["10:00", "10:00", "10:30", "10:15", "10:45"], start=1)]
    rows += [_msg(10 + i, 2, _t(2024, 6, 1, 12), f"31-05 {hm}")
             for i, hm in enumerate(["10:00", "10:30"], start=1)]
    df = spark.createDataFrame(rows, STATION_MESSAGES)
    kept = live.keep_newer_readings(live.parse_messages(df)).collect()
    assert sorted(r.seq for r in kept) == [1, 3, 5, 11, 12]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.one_of(st.none(), st.integers(0, 40))),
                min_size=1, max_size=40),
       st.integers(1, 7))
def test_prior_max_matches_brute_force(spark, events, chunk):
    rows = [(seq, key, None if v is None else _t(2024, 1, 1) + dt.timedelta(minutes=v))
            for seq, (key, v) in enumerate(events)]
    df = spark.createDataFrame(rows, "seq long, key int, t timestamp")
    got = {r.seq: r.prior_max for r in live.prior_max(df, "key", "seq", "t", rows_per_chunk=chunk).collect()}
    for seq, key, t in rows:
        earlier = [x for s, k, x in rows if k == key and s < seq and x is not None]
        want = max(earlier) if earlier else None
        assert (got[seq] and _naive(got[seq])) == (want and _naive(want))


def test_tiers_and_member_dates(spark):
    df = spark.createDataFrame([(dt.date(2023, 12, 31),), (dt.date(2024, 1, 1),)], "d date")
    assert [r.t for r in df.select(storage_tier("d", 2024).alias("t")).collect()] == ["cold", "hot"]
    names = spark.createDataFrame([("20241001.tif",), ("20241301.tif",), ("LEEME.txt",),
                                   ("20240230.tif",), ("2024100.tif",), ("20241001\n.tif",)], "n string")
    got = [r.d for r in names.select(member_date("n").alias("d")).collect()]
    assert got == [dt.date(2024, 10, 1), None, None, None, None, None]


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members:
            zf.writestr(name, data)
    return buf.getvalue()


def test_bad_member_refused_alone(spark, scratch):
    good = _zip([("20241001.tif", b"uno"), ("notes.txt", b"texto"), ("20241002.tif", b"")])
    archives = spark.createDataFrame([
        ("a.zip", 1, 1, 10, _t(2024, 10, 3), len(good), good),
        ("b.zip", 2, 1, 10, _t(2024, 10, 4), 5, b"PK\x03\x04roto"),  # deliberately broken archive
        ("c.zip", 3, 1, 99, _t(2024, 10, 4), len(good), good),
    ], IMAGE_ARCHIVES)
    areas = spark.createDataFrame([(1, "Norte")], AREAS)
    products = spark.createDataFrame([(1, 10, "ndvi")], AREA_PRODUCTS)
    (im.classified_members(archives, areas, products, 2024)
     .withColumn("member_id", F.monotonically_increasing_id()).write.parquet(f"{scratch}/members"))
    images = im.new_images(spark.read.parquet(f"{scratch}/members"), None).collect()
    assert sorted((r.image_date, r.size, r.object_key) for r in images) == [
        (dt.date(2024, 10, 1), 3, "Norte/ndvi/2024-10-01.tif"),
        (dt.date(2024, 10, 2), 0, "Norte/ndvi/2024-10-02.tif")]
    refused = sorted(map(tuple, im.rejected_archive_members(archives, areas, products).collect()), key=str)
    assert refused == [("a.zip", "notes.txt", "bad_name"), ("b.zip", None, "bad_archive"),
                       ("c.zip", None, "unknown_product")]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(0, 5), st.integers(0, 9)), min_size=1, max_size=25))
def test_insert_if_absent_is_idempotent_and_first_wins(spark, tmp_path_factory, rows):
    from milpa.operators.tables import append_new_rows
    path = str(tmp_path_factory.mktemp("merge") / "t")
    batch = spark.createDataFrame([(k, v, pos) for pos, (k, _, v) in enumerate(rows)],
                                  "k int, v int, pos int")
    append_new_rows(spark, batch, path, ["k"], ["pos"])
    first = {r.k: r.v for r in spark.read.parquet(path).collect()}
    want = {}
    for k, _, v in rows:
        want.setdefault(k, v)
    assert first == want
    append_new_rows(spark, batch, path, ["k"], ["pos"])
    assert spark.read.parquet(path).count() == len(want)
