"""Image archive load, listing, fetch, export and audit.

Archive unpacking cannot be stated in SQL, so the load and its rejects are
compared with a plain-Python run over the same Parquet rows.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import io
import os
import random
import zipfile

import pyarrow.parquet as pq
import pytest

from compare import assert_same_rows, duck
from milpa.operators import images as im
from milpa.operators.loads import Load, finished_rows
from milpa.plans import images as jobs
from milpa.plans import maintenance
from milpa.plans.catalog import catalog_tables
from milpa.plans.images import NAMED_SQL
from milpa.schemas import IMAGE_INDEX, IMAGE_REFUSALS, STORED_IMAGES
from milpa.sources.tables import read_table

YEAR = jobs.DEFAULT_YEAR_PARTITION

CASES = [
    (jobs.list_images, jobs.LIST_IMAGES_SQL),
    (jobs.get_images, jobs.GET_IMAGES_SQL),
    (jobs.audit_image_etags, jobs.AUDIT_IMAGE_ETAGS_SQL),
    (maintenance.cascade_delete_stations, maintenance.CASCADE_DELETE_STATIONS_SQL),
    (maintenance.cascade_delete_areas, maintenance.CASCADE_DELETE_AREAS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql)


def _named(folder):
    rows = duck(folder).execute(f"WITH {NAMED_SQL} SELECT * FROM pairs").fetchall()
    return {(a, p): (an, pn) for a, p, an, pn in rows}


def _valid_date(name):
    stem = name.split(".", 1)[0]
    if len(stem) != 8 or not stem.isdigit():
        return None
    try:
        return dt.date(int(stem[:4]), int(stem[4:6]), int(stem[6:]))
    except ValueError:
        return None


def _plain_load(folder):
    named = _named(folder)
    archives = pq.read_table(os.path.join(folder, "image_archives.parquet")).to_pylist()
    index = pq.read_table(os.path.join(folder, "image_index.parquet")).to_pylist()
    taken = {(r["area_id"], r["product_id"], r["date_time"].astimezone(dt.timezone.utc).date())
             for r in index}
    added, rejects = {}, []
    for arc in sorted(archives, key=lambda r: (r["landed_at"], r["path"])):
        try:
            with zipfile.ZipFile(io.BytesIO(arc["content"])) as zf:
                members = [(i.filename, zf.read(i)) for i in zf.infolist() if not i.is_dir()]
        except Exception:
            rejects.append((arc["path"], None, "bad_archive"))
            continue
        names = named.get((arc["area_id"], arc["product_id"]))
        if names is None:
            rejects.append((arc["path"], None, "unknown_product"))
            continue
        for name, data in members:
            day = _valid_date(name)
            if day is None:
                rejects.append((arc["path"], name, "bad_name"))
                continue
            key = (arc["area_id"], arc["product_id"], day)
            if key in taken:
                continue
            taken.add(key)
            added[key] = (f"{names[0]}/{names[1]}/{day.isoformat()}.tif" if None not in names else None,
                          "cold" if day.year < YEAR else "hot", hashlib.md5(data).hexdigest(), len(data))
    return added, rejects


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_archive_load_matches_plain_python(spark, request, which):
    folder = request.getfixturevalue(which)
    added, rejects = _plain_load(folder)
    got = {(r.area_id, r.product_id, r.image_date): (r.object_key, r.tier, r.image_etag, r.size)
           for r in jobs.load_image_archives(spark, folder).collect()}
    assert got == added
    got_rejects = sorted(map(tuple, jobs.rejected_archive_members(spark, folder).collect()),
                         key=str)
    assert got_rejects == sorted(rejects, key=str)


def _load_arguments(spark, folder, scratch):
    areas_df, products_df = catalog_tables(spark, folder)
    return (read_table(spark, folder, "image_archives"), areas_df, products_df, None,
            f"{scratch}/store", f"{scratch}/index", f"{scratch}/rejects")


def _finished(spark, scratch, name, schema):
    return finished_rows(spark, f"{scratch}/{name}", jobs.loads_beside(f"{scratch}/store"), schema)


def test_archive_rerun_adds_nothing(spark, sf_mid, scratch):
    args = _load_arguments(spark, sf_mid, scratch)
    first = jobs.load_archives_into(spark, *args).count()
    assert first > 0
    assert jobs.load_archives_into(spark, *args).count() == 0
    index = _finished(spark, scratch, "index", IMAGE_INDEX)
    assert index.count() == first
    assert index.select("area_id", "product_id", "date_time").distinct().count() == first
    tiers = {r.tier for r in _finished(spark, scratch, "store", STORED_IMAGES).select("tier").distinct().collect()}
    assert tiers <= {"hot", "cold"} and tiers


class Stopped(Exception):
    """Stands for a crash of the load."""


@pytest.mark.parametrize("steps", range(4))
def test_a_load_that_stopped_can_run_again(spark, odd_dir, scratch, monkeypatch, steps):
    """Stopped after none, one, two or all three of its tables are written, but before it is finished."""
    args = _load_arguments(spark, odd_dir, scratch)
    written = []

    def append(self, rows, path, *more):
        if len(written) == steps:
            raise Stopped
        written.append(path)
        original(self, rows, path, *more)

    def finish(self):
        raise Stopped

    original = Load.append
    with monkeypatch.context() as crash, pytest.raises(Stopped):
        crash.setattr(Load, "append", append)
        crash.setattr(Load, "finish", finish)
        jobs.load_archives_into(spark, *args)
    assert len(written) == steps
    assert all(_finished(spark, scratch, name, schema).isEmpty() for name, schema in TABLES.items())
    added = {tuple(r) for r in jobs.load_archives_into(spark, *args).select("area_id", "product_id", "image_date").collect()}
    assert added
    assert jobs.load_archives_into(spark, *args).isEmpty()
    stored = _finished(spark, scratch, "store", STORED_IMAGES).select("area_id", "product_id", "image_date").collect()
    indexed = _finished(spark, scratch, "index", IMAGE_INDEX).selectExpr(
        "area_id", "product_id", "cast(date_time as date)").collect()
    assert sorted(map(tuple, stored)) == sorted(map(tuple, indexed)) == sorted(added)
    refused = _finished(spark, scratch, "rejects", IMAGE_REFUSALS).collect()
    assert sorted(map(str, refused)) == sorted(map(str, im.rejected_archive_members(*args[:3]).collect()))


TABLES = {"store": STORED_IMAGES, "index": IMAGE_INDEX, "rejects": IMAGE_REFUSALS}


def _keyed_store(spark, scratch):
    """Images of 20 kB of noise, made up for the test, in row groups of a few each."""
    rows = [("hot", f"a/p/2024-{m:02}-{d:02}.tif", random.Random(f"{m} {d}").randbytes(20_000))
            for m in range(1, 13) for d in range(1, 29)]
    store = spark.createDataFrame(rows, "bucket string, object_key string, content binary").coalesce(1)
    options = {**im.KEYED_FILES, "parquet.block.size": str(200_000)}
    store.sortWithinPartitions("bucket", "object_key").write.options(**options).parquet(f"{scratch}/keyed")
    return spark.read.parquet(f"{scratch}/keyed"), {key: content for _, key, content in rows}


def _scanned_rows(plan) -> int:
    """Most rows that a scan with contents of an executed plan has handed on."""
    if plan.nodeName().startswith("AdaptiveSparkPlan"):
        return _scanned_rows(plan.executedPlan())
    if "QueryStage" in plan.nodeName():
        return _scanned_rows(plan.plan())
    if plan.nodeName().startswith("Scan parquet"):
        return plan.metrics().get("numOutputRows").get().value() if "content" in plan.toString() else 0
    children = plan.children()
    return max((_scanned_rows(children.apply(i)) for i in range(children.size())), default=0)


def test_a_few_images_are_fetched_without_moving_stored_bytes(spark, scratch, monkeypatch):
    store, contents = _keyed_store(spark, scratch)
    day = dt.date(2024, 7, 9)
    asked = spark.createDataFrame([("a", "p", day), ("a", "p", day), ("a", "p", dt.date(2024, 7, 30)), ("a", None, day)],
                                  jobs.REQUESTS)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fetched = im.get_images(asked, store, YEAR)
        rows = fetched.collect()
        plan = fetched._jdf.queryExecution().executedPlan()
        monkeypatch.setattr(im, "FEW_REQUESTS", 2)
        joined = im.get_images(asked, store, YEAR).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    got = [None if r.content is None else bytes(r.content) for r in rows]
    assert len(rows) == 4 and got.count(contents["a/p/2024-07-09.tif"]) == 2 and got.count(None) == 2
    assert sorted(map(str, rows)) == sorted(map(str, joined))
    steps = fetched._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")).split("\n\n")
    moved = [step for step in steps if "Exchange" in step.split("\n")[0] and "Input" in step]
    assert moved and not any("content" in step for step in moved)
    assert 0 < _scanned_rows(plan) < len(contents) / 10


def test_export_round_trip(spark, sf_mid):
    store = pq.read_table(os.path.join(sf_mid, "image_store.parquet")).to_pylist()
    objects = {(r["bucket"], r["object_key"]): r["content"] for r in store}
    for row in jobs.export_image_zip(spark, sf_mid).collect():
        assert row.zip_name == f"{row.area_name}_{row.product_name}_images_{row.tier}.zip"
        with zipfile.ZipFile(io.BytesIO(row.content)) as zf:
            assert sorted(zf.namelist()) == list(row.members)
            assert all(i.compress_type == zipfile.ZIP_DEFLATED for i in zf.infolist())
            for name in zf.namelist():
                day = dt.date.fromisoformat(name[:10])
                tier = "cold" if day.year < YEAR else "hot"
                want = objects[(tier, f"{row.area_name}/{row.product_name}/{name}")]
                assert zf.read(name) == want and len(want) > 0


def test_export_holds_every_listed_image(spark, sf_mid):
    store = pq.read_table(os.path.join(sf_mid, "image_store.parquet")).to_pylist()
    objects = {(r["bucket"], r["object_key"]): r["content"] for r in store}
    want = {}
    for bucket, key in objects:
        area, product, file_part = key.split("/", 2)
        stem = file_part.split(".", 1)[0]
        try:
            day = dt.date.fromisoformat(stem) if len(stem) == 10 else None
        except ValueError:
            day = None
        if day is None:
            continue
        group = want.setdefault((area, product, bucket), set())
        tier = "cold" if day.year < YEAR else "hot"
        data = objects.get((tier, f"{area}/{product}/{day.isoformat()}.tif"))
        if data:
            group.add(f"{day.isoformat()}.tif")
    got = {(r.area_name, r.product_name, r.tier): set(r.members)
           for r in jobs.export_image_zip(spark, sf_mid).collect()}
    assert got == want


def test_get_images_from_a_list(spark, sf_mid):
    store = pq.read_table(os.path.join(sf_mid, "image_store.parquet")).to_pylist()
    hot = next(r for r in store if r["bucket"] == "hot" and "copia" not in r["object_key"]
               and r["object_key"].rsplit("/", 1)[1][:4] >= str(YEAR))
    area, product, file_part = hot["object_key"].split("/", 2)
    day = dt.date.fromisoformat(file_part[:10])
    rows = jobs.get_images(spark, sf_mid, [(area, product, day), (area, product, dt.date(1999, 1, 1))]).collect()
    got = {r.image_date: r for r in rows}
    assert got[day].content == hot["content"] and got[day].download_name == f"{area}_{product}_{file_part}"
    assert got[dt.date(1999, 1, 1)].content is None


def test_loaded_images_can_be_listed_fetched_and_exported(spark, sf_mid, scratch):
    store = jobs.refresh_store_into(spark, sf_mid, scratch)
    landed = {(r["bucket"], r["object_key"]): hashlib.md5(r["content"] or b"").hexdigest() for r in
              pq.read_table(os.path.join(sf_mid, "image_store.parquet")).to_pylist()}
    added = {(tier, key): etag for key, tier, etag, _ in _plain_load(sf_mid)[0].values() if key}
    assert added
    got = {(r.bucket, r.object_key): (r.etag, r.loaded) for r in jobs.refresh_image_store(spark, sf_mid).collect()}
    assert set(got) == set(landed) | set(added)
    assert {key for key, (_, loaded) in got.items() if loaded} == set(added)
    assert all(etag == landed[key] for key, (etag, loaded) in got.items() if not loaded)
    bucket, key = next(iter(added))
    area, product, file_part = key.split("/")
    assert im.list_images(store, area, product, bucket).filter(f"object_key = '{key}'").count() == 1
    asked = spark.createDataFrame([(area, product, dt.date.fromisoformat(file_part[:10]))], jobs.REQUESTS)
    assert hashlib.md5(im.get_images(asked, store, YEAR).first().content).hexdigest() == got[bucket, key][0]
    zips = im.export_image_zip(store, YEAR).filter(f"area_name = '{area}' and product_name = '{product}'")
    assert any(file_part in r.members for r in zips.collect() if r.tier == bucket)


def test_misplaced_and_missing_images_in_exports(spark):
    # Invented objects: a date in the wrong tier, a copy without its original, an empty image.
    store = spark.createDataFrame([
        ("hot", "a/p/2020-01-01.tif", b"wrong"), ("cold", "a/p/2020-01-01.tif", b"right"),
        ("hot", "a/p/2024-05-01.copy.tif", b"copy"), ("hot", "a/q/2024-05-02.tif", b"")],
        "bucket string, object_key string, content binary")
    got = {}
    for r in im.export_image_zip(store, 2024).collect():
        with zipfile.ZipFile(io.BytesIO(r.content)) as packed:
            got[r.product_name, r.tier] = {name: packed.read(name) for name in packed.namelist()}
    right = {"2020-01-01.tif": b"right"}
    assert got == {("p", "hot"): right, ("p", "cold"): right, ("q", "hot"): {}}


def test_retiering_loses_no_bytes(spark, scratch):
    rows = [("hot", "a/p/2024-01-01.tif", b"1"), ("hot", "a/p/2024-01-02.tif", b"2"), ("cold", "a/p/2024-01-02.tif", b"2"),
            ("hot", "a/p/2024-01-03.tif", b"3"), ("cold", "a/p/2024-01-03.tif", b"x"), ("hot", "a/p/notes.txt", b""),
            ("cold", "a/p/2025-01-01.tif", None)]
    store = spark.createDataFrame(rows, "bucket string, object_key string, content binary")
    plan = jobs.retier_store_into(spark, store, f"{scratch}/first", 2025)
    assert {(r.bucket, r.object_key[4:]): r.action for r in plan.collect()} == {
        ("hot", "2024-01-01.tif"): "move", ("hot", "2024-01-02.tif"): "drop", ("cold", "2024-01-02.tif"): "keep",
        ("hot", "2024-01-03.tif"): "conflict", ("cold", "2024-01-03.tif"): "keep", ("hot", "notes.txt"): "keep",
        ("cold", "2025-01-01.tif"): "move"}
    after = spark.read.parquet(f"{scratch}/first/store")
    moved = {("cold", *rows[0][1:]), *rows[2:6], ("hot", *rows[6][1:])}
    assert {(r.bucket, r.object_key, r.content if r.content is None else bytes(r.content)) for r in after.collect()} == moved
    again = jobs.retier_store_into(spark, after, f"{scratch}/second", 2025)
    assert {r.action for r in again.collect()} == {"keep", "conflict"}
