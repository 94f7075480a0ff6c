"""Image jobs: archive load, rejects, listing, fetch, ZIP export, etag audit, deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milpa.functions.images import content_etag
from milpa.operators import images as im
from milpa.operators import refetch
from milpa.operators.loads import Load, finished_rows
from milpa.plans.catalog import CATALOG_TABLES_SQL, catalog_tables
from milpa.schemas import IMAGE_INDEX, IMAGE_REFUSALS, STORED_IMAGES
from milpa.session import new_work_dir
from milpa.sources.tables import read_table

REQUESTS = "area_name string, product_name string, image_date date"

# Images dated before 1 January of this year are kept in the cold tier.
DEFAULT_YEAR_PARTITION = 2024


def loads_beside(store_path: str) -> str:
    """Where the list of finished loads of an image store lies unless told otherwise."""
    return f"{store_path.rstrip('/')}_loads"


def load_archives_into(spark: SparkSession, archives: DataFrame, areas_df: DataFrame,
                       area_products_df: DataFrame, base_index: DataFrame | None,
                       store_path: str, index_path: str, rejects_path: str,
                       year_partition: int = DEFAULT_YEAR_PARTITION, loads_path: str | None = None) -> DataFrame:
    """Unpack archives into the tiered image store and append their index rows.

    Images are appended to ``store_path`` partitioned by ``tier``; only then are
    their index rows (midnight UTC, unquoted MD5) appended to ``index_path``, and
    refused archives and members to ``rejects_path``. All of it counts once the load
    is on the list of finished loads at ``loads_path`` (by default beside the store);
    ``finished_rows`` reads the tables accordingly. Dates already indexed (in
    ``base_index`` or by a finished load) are skipped. So a rerun adds nothing, and
    a load that stopped at any point can be run again. Returns the images added,
    without their bytes.
    """
    loads_path = loads_path or loads_beside(store_path)
    load = Load(spark, loads_path)
    index = finished_rows(spark, index_path, loads_path, IMAGE_INDEX)
    if base_index is not None:
        index = index.unionByName(base_index.select(*index.columns))
    # Archives are unpacked once, into a work table that images and refusals read.
    members_path = new_work_dir(spark, "archive-members")
    (im.classified_members(archives, areas_df, area_products_df, year_partition)
     .withColumn("member_id", F.monotonically_increasing_id()).write.parquet(members_path))
    members = spark.read.parquet(members_path)
    images = im.new_images(members, index).sortWithinPartitions("tier", "object_key")
    load.append(images, store_path, ["tier"], im.KEYED_FILES)
    batch = load.written(store_path, STORED_IMAGES)
    load.append(im.index_rows(batch), index_path)
    refused = im.rejected_archive_members(archives, areas_df, area_products_df, year_partition, members)
    load.append(refused.exceptAll(finished_rows(spark, rejects_path, loads_path, IMAGE_REFUSALS)), rejects_path)
    load.finish()
    return batch.select("area_id", "product_id", "image_date", "object_key", "tier",
                        "image_etag", "size")


def refresh_image_store(spark: SparkSession, folder: str,
                        year_partition: int = DEFAULT_YEAR_PARTITION) -> DataFrame:
    """Load the landed archives and write the image store with their images beside the old ones.

    Returns one row per object of the refreshed store: bucket, object_key, size,
    etag (MD5), and whether it was loaded now.
    """
    work = new_work_dir(spark, "refresh")
    refresh_store_into(spark, folder, work, year_partition)
    return spark.read.parquet(f"{work}/refreshed").select(
        "bucket", "object_key", F.length("content").cast("long").alias("size"),
        content_etag("content").alias("etag"), "loaded")


def refresh_store_into(spark: SparkSession, folder: str, target: str,
                       year_partition: int = DEFAULT_YEAR_PARTITION) -> DataFrame:
    """Write the refreshed image store to ``target``/refreshed and return it.

    The result can be listed, fetched from and exported like the landed store. Its
    files are sorted by key, so that fetching a few images reads little else.
    """
    areas_df, products_df = catalog_tables(spark, folder)
    load_archives_into(spark, read_table(spark, folder, "image_archives"), areas_df, products_df,
                       read_table(spark, folder, "image_index"), f"{target}/store", f"{target}/index",
                       f"{target}/rejects", year_partition)
    images = finished_rows(spark, f"{target}/store", loads_beside(f"{target}/store"), STORED_IMAGES)
    (im.refreshed_store(read_table(spark, folder, "image_store"), images)
     .sortWithinPartitions("bucket", "object_key").write.options(**im.KEYED_FILES).parquet(f"{target}/refreshed"))
    return spark.read.parquet(f"{target}/refreshed")


def load_image_archives(spark: SparkSession, folder: str,
                        year_partition: int = DEFAULT_YEAR_PARTITION) -> DataFrame:
    """Load the landed archives into a fresh store and index beside the landed index."""
    areas_df, products_df = catalog_tables(spark, folder)
    work = new_work_dir(spark, "images")
    return load_archives_into(
        spark, read_table(spark, folder, "image_archives"), areas_df, products_df,
        read_table(spark, folder, "image_index"), f"{work}/store", f"{work}/index",
        f"{work}/rejects", year_partition)


def retier_store_into(spark: SparkSession, store: DataFrame, target: str, year_partition: int) -> DataFrame:
    """Write the store with every image in the bucket its date calls for to ``target``/store.

    Returns the plan that was followed, written beside it.
    """
    im.retier_plan(store, year_partition).write.parquet(f"{target}/plan")
    plan = spark.read.parquet(f"{target}/plan")
    (im.retiered_store(store, plan, year_partition).sortWithinPartitions("bucket", "object_key")
     .write.options(**im.KEYED_FILES).parquet(f"{target}/store"))
    return plan


def retier_image_store(spark: SparkSession, folder: str, year_partition: int = DEFAULT_YEAR_PARTITION + 1) -> DataFrame:
    """Move stored images to the bucket their date calls for once the hot tier begins a year later."""
    return retier_store_into(spark, read_table(spark, folder, "image_store"), new_work_dir(spark, "retier"),
                             year_partition)


def rejected_archive_members(spark: SparkSession, folder: str,
                             year_partition: int = DEFAULT_YEAR_PARTITION) -> DataFrame:
    """Archives and ZIP members the image load refuses, with a reason."""
    areas_df, products_df = catalog_tables(spark, folder)
    return im.rejected_archive_members(read_table(spark, folder, "image_archives"), areas_df,
                                       products_df, year_partition)


def list_images(spark: SparkSession, folder: str, area_name: str | None = None,
                product_name: str | None = None, bucket: str | None = None) -> DataFrame:
    """Stored image objects with area, product and date read from each key."""
    return im.list_images(read_table(spark, folder, "image_store"), area_name, product_name, bucket)


def image_store_listing_by_prefix(spark: SparkSession, folder: str, bucket: str | None = None,
                                  area_name: str | None = None, product_name: str | None = None) -> DataFrame:
    """Loose image files landed as a folder tree, with bucket and key taken from their paths."""
    return im.list_image_files(read_table(spark, folder, "image_files"), bucket, area_name, product_name)


def plan_image_refetch(spark: SparkSession, folder: str) -> DataFrame:
    """New requests for the dates whose requested images never arrived."""
    areas_df, products_df = catalog_tables(spark, folder)
    members = im.classified_members(read_table(spark, folder, "image_archives"), areas_df, products_df,
                                    DEFAULT_YEAR_PARTITION, with_content=False)
    return refetch.plan_refetch(read_table(spark, folder, "image_responses"), products_df,
                                read_table(spark, folder, "image_index"), members)


def get_images(spark: SparkSession, folder: str, requests: DataFrame | list | None = None,
               year_partition: int = DEFAULT_YEAR_PARTITION) -> DataFrame:
    """Image bytes for the given requests, by default one per image-index row.

    ``requests`` may be a DataFrame or a list of (area_name, product_name,
    image_date) tuples.
    """
    if isinstance(requests, list):
        requests = spark.createDataFrame(requests, REQUESTS)
    if requests is None:
        areas_df, products_df = catalog_tables(spark, folder)
        requests = im.index_requests(read_table(spark, folder, "image_index"), areas_df, products_df)
    return im.get_images(requests, read_table(spark, folder, "image_store"), year_partition)


def export_image_zip(spark: SparkSession, folder: str,
                     year_partition: int = DEFAULT_YEAR_PARTITION) -> DataFrame:
    """One deflated ZIP per area product and tier of the stored images."""
    return im.export_image_zip(read_table(spark, folder, "image_store"), year_partition)


def audit_image_etags(spark: SparkSession, folder: str,
                      year_partition: int = DEFAULT_YEAR_PARTITION) -> DataFrame:
    """Every image-index row checked against the stored object's MD5."""
    areas_df, products_df = catalog_tables(spark, folder)
    return im.audit_image_etags(read_table(spark, folder, "image_index"),
                                read_table(spark, folder, "image_store"), areas_df, products_df,
                                year_partition)


# ---------------------------------------------------------------------------
# DuckDB statements of what the jobs above return, over views named after the tables.
# ---------------------------------------------------------------------------

def _key_date_sql(file_expr: str) -> str:
    stem = f"split_part({file_expr}, '.', 1)"
    return (f"CASE WHEN regexp_matches({stem}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
            f"THEN try_cast({stem} AS DATE) END")


LISTING_SQL = f"""
listing AS (
  SELECT bucket, object_key, split_part(object_key, '/', 1) AS area_name,
         split_part(object_key, '/', 2) AS product_name,
         {_key_date_sql("regexp_extract(object_key, '^[^/]*/[^/]*/(.*)$', 1)")} AS key_date
  FROM image_store)"""

IMAGE_STORE_LISTING_BY_PREFIX_SQL = r"""
WITH named AS (
  SELECT split_part(path, '/', 3) AS bucket, length AS size,
         regexp_extract(path, '^[^/]*/[^/]*/[^/]*/(.*)$', 1, 's') AS object_key FROM image_files),
parts AS (SELECT *, string_split(object_key, '/') AS p FROM named)
SELECT bucket, object_key, CASE WHEN len(p) > 1 THEN p[1] END AS area_name,
       CASE WHEN len(p) > 2 THEN p[2] END AS product_name,
       CASE WHEN regexp_full_match(split_part(p[3], '.', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_cast(split_part(p[3], '.', 1) AS DATE) END AS key_date, size
FROM parts"""

LIST_IMAGES_SQL = f"WITH {LISTING_SQL} SELECT * FROM listing"

NAMED_SQL = f"""{CATALOG_TABLES_SQL},
pairs AS (
  SELECT p.area_id, p.product_id, a.area_name, p.product_name
  FROM area_products p JOIN areas a ON p.area_id = a.area_id),
named AS (SELECT * FROM pairs WHERE area_name IS NOT NULL AND product_name IS NOT NULL)"""

GET_IMAGES_SQL = f"""WITH {NAMED_SQL},
req AS (
  SELECT n.area_name, n.product_name, CAST(timezone('UTC', i.date_time) AS DATE) AS image_date
  FROM image_index i LEFT JOIN pairs n ON i.area_id = n.area_id AND i.product_id = n.product_id),
obj AS (SELECT DISTINCT ON (bucket, object_key) bucket, object_key, content FROM image_store)
SELECT r.area_name, r.product_name, r.image_date,
       r.area_name || '_' || r.product_name || '_' || strftime(r.image_date, '%Y-%m-%d') || '.tif'
         AS download_name,
       o.content
FROM req r LEFT JOIN obj o
  ON o.object_key = r.area_name || '/' || r.product_name || '/' || strftime(r.image_date, '%Y-%m-%d') || '.tif'
 AND o.bucket = CASE WHEN year(r.image_date) < {DEFAULT_YEAR_PARTITION} THEN 'cold' ELSE 'hot' END"""

AUDIT_IMAGE_ETAGS_SQL = f"""WITH {NAMED_SQL},
obj AS (SELECT DISTINCT ON (bucket, object_key) bucket, object_key, md5(content) AS h FROM image_store),
k AS (
  SELECT i.*, n.area_name,
         n.area_name || '/' || n.product_name || '/'
           || strftime(CAST(timezone('UTC', i.date_time) AS DATE), '%Y-%m-%d') || '.tif' AS object_key,
         CASE WHEN year(CAST(timezone('UTC', i.date_time) AS DATE)) < {DEFAULT_YEAR_PARTITION}
              THEN 'cold' ELSE 'hot' END AS bucket
  FROM image_index i LEFT JOIN named n ON i.area_id = n.area_id AND i.product_id = n.product_id)
SELECT k.product_id, k.area_id, k.date_time,
       CASE WHEN k.area_name IS NULL THEN 'unknown_product'
            WHEN o.h IS NULL THEN 'missing'
            WHEN lower(regexp_replace(k.image_etag, '^"|"$', '', 'g')) = o.h THEN 'match'
            ELSE 'mismatch' END AS status
FROM k LEFT JOIN obj o ON o.bucket = k.bucket AND o.object_key = k.object_key"""
