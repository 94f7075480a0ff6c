"""Dated images: archive unpacking, tiered storage, index, listing, fetch, export, audit.

Landed ZIP archives hold members named 'YYYYMMDD.ext'. Each member becomes
an image object keyed '{area}/{product}/{YYYY-MM-DD}.tif', stored in the
'cold' tier when dated before 1 January of ``year_partition`` and 'hot'
otherwise, and indexed at midnight UTC with the MD5 of its bytes.

Only unzipping and zipping run in Python (``mapInPandas`` and
``applyInPandas`` with the standard ``zipfile`` module); keys, tiers, hashes,
joins and first-write-wins selection stay in the JVM.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BinaryType, BooleanType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampType,
)

from milpa.functions.images import (
    content_etag, download_name, image_key, key_date, key_parts, member_date,
    normalized_etag, stem_date, storage_tier,
)
from milpa.functions.time import utc_date, utc_midnight
from milpa.operators.tables import first_per_key
from milpa.session import ship_to_workers

MEMBERS = StructType([
    StructField("path", StringType(), True),
    StructField("request_id", LongType(), True),
    StructField("area_id", IntegerType(), True),
    StructField("product_id", IntegerType(), True),
    StructField("landed_at", TimestampType(), True),
    StructField("readable", BooleanType(), True),
    StructField("member", StringType(), True),
    StructField("member_pos", IntegerType(), True),
    StructField("content", BinaryType(), True),
])


#: Bytes of unpacked images that a task hands on at a time.
UNPACKED_BYTES = 16 << 20

_ARCHIVE = ["path", "request_id", "area_id", "product_id", "landed_at"]


def _unzip_one(archive: dict, with_content: bool) -> Iterator[dict]:
    row = {**{name: archive[name] for name in _ARCHIVE}, "readable": True, "member": None, "member_pos": None,
           "content": None}
    try:
        packed = zipfile.ZipFile(io.BytesIO(bytes(archive["content"])))
        members = [info for info in packed.infolist() if not info.is_dir()]
        # Checks every member before the first is handed on, without holding any.
        readable = packed.testzip() is None
    except Exception:
        readable = False
    if not readable:
        yield {**row, "readable": False}
    elif not members:
        yield row
    else:
        for pos, info in enumerate(members):
            yield {**row, "member": info.filename, "member_pos": pos,
                   "content": packed.read(info) if with_content else None}


def explode_image_archives(archives: DataFrame, with_content: bool = True) -> DataFrame:
    """One row per ZIP member in archive order; an unreadable archive gives one row.

    ``readable`` is false for content that is not a readable ZIP (its member
    is null). An archive with no members gives one readable row with a null
    member. Archives are unpacked inside tasks, which hold one archive and
    ``UNPACKED_BYTES`` of its images at a time. Without ``with_content`` the
    members' bytes are checked but left out.
    """
    ship_to_workers(archives.sparkSession)
    names = [f.name for f in MEMBERS.fields]

    def unzip(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, size = [], 0
            for archive in batch.to_dict("records"):
                for row in _unzip_one(archive, with_content):
                    rows.append(row)
                    size += len(row["content"] or b"")
                    if size >= UNPACKED_BYTES:
                        yield pd.DataFrame(rows, columns=names)
                        rows, size = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=names)

    return archives.select(*_ARCHIVE, "content").mapInPandas(unzip, MEMBERS)


def catalogued_pairs(areas_df: DataFrame, area_products_df: DataFrame) -> DataFrame:
    """(area_id, product_id, area_name, product_name) for every area product; names may be null."""
    return (area_products_df.join(areas_df, on="area_id", how="inner")
            .select("area_id", "product_id", "area_name", "product_name"))


def classified_members(archives: DataFrame, areas_df: DataFrame, area_products_df: DataFrame,
                       year_partition: int, with_content: bool = True) -> DataFrame:
    """Exploded members with names, date, key, tier and a refusal reason.

    Reasons: 'bad_archive' (not a readable ZIP), 'unknown_product' (the
    archive's area product is not catalogued), 'bad_name' (member name is
    not a real YYYYMMDD date). Whole-archive refusals keep a null member. An
    image whose area or product has no name gets a null key.
    """
    members = explode_image_archives(archives, with_content)
    names = catalogued_pairs(areas_df, area_products_df).withColumn("catalogued", F.lit(True))
    tagged = members.join(names, on=["area_id", "product_id"], how="left")
    day = member_date("member")
    reason = (F.when(~F.col("readable"), F.lit("bad_archive"))
              .when(F.col("catalogued").isNull(), F.lit("unknown_product"))
              .when(F.col("member").isNotNull() & day.isNull(), F.lit("bad_name")))
    return (tagged.withColumn("image_date", day).withColumn("reason", reason)
            .withColumn("object_key", image_key("area_name", "product_name", "image_date"))
            .withColumn("tier", storage_tier("image_date", year_partition)))


def rejected_archive_members(archives: DataFrame, areas_df: DataFrame,
                             area_products_df: DataFrame, year_partition: int = 2024,
                             classified: DataFrame | None = None) -> DataFrame:
    """Archives and members the image load refuses: path, member, reason.

    ``classified`` may pass members already unpacked by ``classified_members``.
    """
    if classified is None:
        classified = classified_members(archives, areas_df, area_products_df, year_partition, with_content=False)
    refused = classified.filter(F.col("reason").isNotNull())
    whole = (refused.filter(F.col("reason") != "bad_name")
             .select("path", F.lit(None).cast("string").alias("member"), "reason").distinct())
    members = refused.filter(F.col("reason") == "bad_name").select("path", "member", "reason")
    return whole.unionByName(members)


def new_images(members: DataFrame, index: DataFrame | None) -> DataFrame:
    """Images an archive load adds: first member per (area, product, date), new dates only.

    ``members`` is a written table of ``classified_members`` with a ``member_id``
    that names each row. Archives are taken by landed_at then path, members in
    archive order; dates the index already holds are skipped. Both are decided on
    keys alone, and only then are the bytes of the chosen members read. Columns:
    area_id, product_id, image_date, object_key, tier, image_etag, size, content,
    and the place in the load order: landed_at, path, member_pos.
    """
    key = ["area_id", "product_id", "image_date"]
    valid = members.filter(F.col("reason").isNull() & F.col("member").isNotNull())
    order = ["landed_at", "path", "member_pos", "member_id"]
    fresh = valid.select(*key, *order)
    if index is not None:
        indexed = index.select("area_id", "product_id", utc_date("date_time").alias("image_date"))
        fresh = fresh.join(indexed, on=key, how="left_anti")
    chosen = first_per_key(fresh, key, order).select("member_id")
    return members.join(chosen, on="member_id", how="left_semi").select(
        *key, "object_key", "tier", content_etag("content").alias("image_etag"),
        F.length("content").cast("long").alias("size"), "content", "landed_at", "path", "member_pos")


def stored_objects(images: DataFrame) -> DataFrame:
    """Loaded images as objects of the image store: bucket, object_key, content.

    Images without a key are left out. Where areas or products share their names,
    the image that came last in the load order stays.
    """
    named = images.filter(F.col("object_key").isNotNull())
    last = (named.groupBy(F.col("tier").alias("bucket"), "object_key")
            .agg(F.max(F.struct("landed_at", "path", "member_pos")).alias("_last")))
    place = F.struct("landed_at", "path", "member_pos")
    return (named.withColumnRenamed("tier", "bucket").withColumn("_last", place)
            .join(last, on=["bucket", "object_key", "_last"], how="left_semi")
            .select("bucket", "object_key", "content"))


def refreshed_store(store: DataFrame, images: DataFrame) -> DataFrame:
    """The image store with loaded images in place of objects of the same bucket and key.

    Columns: bucket, object_key, content, and ``loaded``, whether the object is a
    loaded image.
    """
    added, place = stored_objects(images), ["bucket", "object_key"]
    # Found on keys alone: the few objects replaced rather than all new ones meet the stored bytes.
    replaced = store.select(*place).join(added.select(*place), on=place, how="left_semi")
    kept = store.select(*place, "content").join(replaced, on=place, how="left_anti")
    return kept.withColumn("loaded", F.lit(False)).unionByName(added.withColumn("loaded", F.lit(True)))


def index_rows(images: DataFrame) -> DataFrame:
    """Image-index rows for stored images: midnight UTC of the image date, quoted-free etag."""
    return images.select("product_id", "area_id", utc_midnight("image_date").alias("date_time"),
                         "image_etag")


def list_images(store: DataFrame, area_name: str | None = None, product_name: str | None = None,
                bucket: str | None = None) -> DataFrame:
    """Stored objects with area, product and date read from each key; never the bytes."""
    area, product, _ = key_parts("object_key")
    listed = store.select("bucket", "object_key", area.alias("area_name"),
                          product.alias("product_name"), key_date("object_key").alias("key_date"))
    if bucket is not None:
        listed = listed.filter(F.col("bucket") == F.lit(bucket))
    if area_name is not None:
        listed = listed.filter(F.col("area_name") == F.lit(area_name))
    if product_name is not None:
        listed = listed.filter(F.col("product_name") == F.lit(product_name))
    return listed


#: Folder below which loose image files land, as bucket/object key.
LOOSE_IMAGES = "landing/imagenes_sueltas/"


def list_image_files(files: DataFrame, bucket: str | None = None, area_name: str | None = None,
                     product_name: str | None = None, root: str = LOOSE_IMAGES) -> DataFrame:
    """Loose image files (``path``, ``length``) with bucket, key and what the key tells; never the bytes.

    Every file below ``root`` is listed, whatever its kind. Area and product are the
    key's first two folders, null where it has fewer. The longest path prefix that
    the given names fix is pushed to the scan.
    """
    prefix = root
    for name in (bucket, area_name, product_name):
        if name is None:
            break
        prefix += name + "/"
    place = F.substring(F.col("path"), len(root) + 1, 1 << 30)
    parts = F.split("object_key", "/")

    def part(number: int, least: int) -> Column:
        return F.when(F.size(parts) > least, F.get(parts, F.lit(number)))

    listed = (files.filter(F.col("path").startswith(prefix))
              .select(F.substring_index(place, "/", 1).alias("bucket"),
                      F.regexp_replace(place, r"\A[^/]*/", "").alias("object_key"), F.col("length").alias("size"))
              .select("bucket", "object_key", part(0, 1).alias("area_name"), part(1, 2).alias("product_name"),
                      stem_date(F.substring_index(part(2, 2), ".", 1)).alias("key_date"), "size"))
    wanted = {"bucket": bucket, "area_name": area_name, "product_name": product_name}
    for column, name in wanted.items():
        if name is not None:
            listed = listed.filter(F.col(column) == F.lit(name))
    return listed


#: How image stores are written: row groups of a few images, each with a Bloom filter of its keys.
#: Without the row checks, a group would hold a hundred images, however large they are.
KEYED_FILES = {"parquet.block.size": str(16 << 20), "parquet.block.size.row.check.min": "4",
               "parquet.page.size.row.check.min": "4", "parquet.bloom.filter.enabled#object_key": "true",
               "parquet.bloom.filter.expected.ndv#object_key": "4096"}

#: Up to so many requests are looked up by key in the scan, without moving any stored bytes.
FEW_REQUESTS = 1000


def get_images(requests: DataFrame, store: DataFrame, year_partition: int) -> DataFrame:
    """Fetch bytes for (area_name, product_name, image_date) requests from the date's tier.

    ``content`` is null when that tier's bucket lacks the key, or a name is missing.
    The store holds each key once per bucket. A few requests are pushed to the scan
    as a list of keys, which skips all row groups that hold none of them; many are
    joined with the store.
    """
    keyed = requests.select(
        "area_name", "product_name", "image_date",
        download_name("area_name", "product_name", "image_date").alias("download_name"),
        image_key("area_name", "product_name", "image_date").alias("object_key"),
        storage_tier("image_date", year_partition).alias("bucket"))
    objects, place = store.select("bucket", "object_key", "content"), ["bucket", "object_key"]
    few = keyed.select(*place).limit(FEW_REQUESTS + 1).collect()
    if len(few) > FEW_REQUESTS:
        answered = keyed.join(objects, on=place, how="left")
    else:
        buckets, keys = ({row[i] for row in few if row.object_key is not None} for i in (0, 1))
        wanted = objects.filter(F.col("bucket").isin(buckets) & F.col("object_key").isin(keys))
        found = wanted.join(F.broadcast(keyed), on=place)
        missing = keyed.join(F.broadcast(wanted.select(*place)), on=place, how="left_anti")
        answered = found.unionByName(missing.withColumn("content", F.lit(None).cast("binary")))
    return answered.select("area_name", "product_name", "image_date", "download_name", "content")


def index_requests(index: DataFrame, areas_df: DataFrame, area_products_df: DataFrame) -> DataFrame:
    """One image request per index row; names that the catalog lacks are null."""
    names = catalogued_pairs(areas_df, area_products_df)
    return index.join(names, on=["area_id", "product_id"], how="left").select(
        "area_name", "product_name", utc_date("date_time").alias("image_date"))


ZIP_OUT = StructType([
    StructField("area_name", StringType(), True),
    StructField("product_name", StringType(), True),
    StructField("tier", StringType(), True),
    StructField("zip_name", StringType(), True),
    StructField("members", ArrayType(StringType(), True), True),
    StructField("content", BinaryType(), True),
])


def _zip_group(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
    area, product, tier = key
    present = group[group["content"].notna()]
    present = present[present["content"].map(len) > 0].sort_values("member")
    present = present.drop_duplicates("member")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", compression=zipfile.ZIP_DEFLATED) as zf:
        for name, data in zip(present["member"], present["content"]):
            zf.writestr(name, bytes(data))
    return pd.DataFrame([{
        "area_name": area, "product_name": product, "tier": tier,
        "zip_name": f"{area}_{product}_images_{tier}.zip",
        "members": list(present["member"]), "content": buf.getvalue(),
    }])


def export_image_zip(store: DataFrame, year_partition: int) -> DataFrame:
    """One deflated ZIP per (area_name, product_name, tier) of listed, dated keys.

    Keys are listed per bucket; each listed date's image is read from the
    bucket its own date's tier names, and missing or empty images are
    skipped. Members are 'YYYY-MM-DD.tif' with the bytes unchanged. An object in
    its own tier goes straight to its group, so its bytes move once; only dates
    listed in the other tier are looked up by key.
    """
    area, product, _ = key_parts("object_key")
    group = ["area_name", "product_name", "tier"]
    dated = (store.select(area.alias("area_name"), product.alias("product_name"), F.col("bucket").alias("tier"),
                          key_date("object_key").alias("day"), "object_key", "content")
             .filter(F.col("day").isNotNull())
             .withColumn("own_key", image_key("area_name", "product_name", "day"))
             .withColumn("own_tier", storage_tier("day", year_partition))
             .withColumn("member", F.concat(F.date_format("day", "yyyy-MM-dd"), F.lit(".tif"))))
    own = dated.filter("object_key = own_key and tier = own_tier").select(*group, "member", "content")
    elsewhere = (dated.filter("tier <> own_tier")
                 .select(*group, "member", F.col("own_tier").alias("bucket"), F.col("own_key").alias("object_key"))
                 .distinct())
    looked_up = elsewhere.join(store.select("bucket", "object_key", "content"), on=["bucket", "object_key"])
    # Groups of which no image is left still get an empty ZIP.
    groups = dated.select(*group).distinct().select(
        *group, F.lit(None).cast("string").alias("member"), F.lit(None).cast("binary").alias("content"))
    fetched = own.unionByName(looked_up.select(*own.columns)).unionByName(groups)
    ship_to_workers(store.sparkSession)
    return fetched.groupBy("area_name", "product_name", "tier").applyInPandas(_zip_group, ZIP_OUT)


def audit_image_etags(index: DataFrame, store: DataFrame, areas_df: DataFrame,
                      area_products_df: DataFrame, year_partition: int) -> DataFrame:
    """Each index row checked against its stored object: match, mismatch, missing, unknown_product."""
    names = catalogued_pairs(areas_df, area_products_df).filter("area_name is not null and product_name is not null")
    day = utc_date("date_time")
    keyed = (index.join(names, on=["area_id", "product_id"], how="left")
             .withColumn("object_key", image_key("area_name", "product_name", day))
             .withColumn("bucket", storage_tier(day, year_partition)))
    # Hashed in the scan: only keys and digests are shuffled.
    hashes = store.select("bucket", "object_key", content_etag("content").alias("_md5"))
    hashes = hashes.groupBy("bucket", "object_key").agg(F.min("_md5").alias("_md5"))
    checked = keyed.join(hashes, on=["bucket", "object_key"], how="left")
    status = (F.when(F.col("area_name").isNull(), F.lit("unknown_product"))
              .when(F.col("_md5").isNull(), F.lit("missing"))
              .when(normalized_etag("image_etag") == F.col("_md5"), F.lit("match"))
              .otherwise(F.lit("mismatch")))
    return checked.select("product_id", "area_id", "date_time", status.alias("status"))


def _target_bucket(year_partition: int) -> Column:
    day = key_date("object_key")
    return F.when(day.isNull(), F.col("bucket")).otherwise(storage_tier(day, year_partition))


def retier_plan(store: DataFrame, year_partition: int) -> DataFrame:
    """What a new boundary between hot and cold means for each stored object.

    Columns: bucket, object_key, target_bucket, and action: keep, move, drop (the
    target holds the same bytes) or conflict (it holds others). Objects without a
    date stay. Compares digests, so no image bytes are shuffled.
    """
    objects = store.select("bucket", "object_key", F.sha2("content", 256).alias("_digest"),
                           _target_bucket(year_partition).alias("target_bucket"))
    there = objects.select(F.col("bucket").alias("target_bucket"), "object_key", F.col("_digest").alias("_other"),
                           F.lit(True).alias("_taken"))
    action = (F.when(F.col("bucket") == F.col("target_bucket"), "keep").when(F.col("_taken").isNull(), "move")
              .when(F.col("_digest").eqNullSafe(F.col("_other")), "drop").otherwise("conflict"))
    return objects.join(there, ["target_bucket", "object_key"], "left").select(
        "bucket", "object_key", "target_bucket", action.alias("action"))


def retiered_store(store: DataFrame, plan: DataFrame, year_partition: int) -> DataFrame:
    """The image store after the moves and drops of ``retier_plan``.

    Objects in their own bucket pass straight through; only the others meet the plan.
    """
    objects = store.select("bucket", "object_key", "content")
    stays = F.col("bucket") == _target_bucket(year_partition)
    changes = plan.filter("action in ('move', 'drop')")
    moved = objects.filter(~stays).join(changes, ["bucket", "object_key"], "left")
    return objects.filter(stays).unionByName(
        moved.filter("action is null or action = 'move'").select(
            F.coalesce("target_bucket", "bucket").alias("bucket"), "object_key", "content"))
