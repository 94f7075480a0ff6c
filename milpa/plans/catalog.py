"""Catalog jobs: area and product tables, lookups, request planning, responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milpa.functions.time import utc_date
from milpa.operators import catalog as cat
from milpa.operators.tables import append_new_rows
from milpa.session import new_work_dir
from milpa.sources.tables import read_table


def _catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "imagery_catalog")


def catalog_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(areas, area products) as the catalog load builds them from empty."""
    catalog = _catalog(spark, folder)
    return cat.areas(catalog), cat.area_products(catalog)


def load_catalog_into(spark: SparkSession, catalog: DataFrame, areas_path: str,
                      products_path: str) -> tuple[DataFrame, DataFrame]:
    """Insert-if-absent load of landed payloads into the areas and area products tables.

    Areas are written before their products. Existing names are never
    updated, so a rename in a later payload, or loading the same payloads
    again, changes nothing. A catalog without any row is an error. Returns both
    tables after the load.
    """
    cat.check_landed(catalog)
    active = catalog.filter(F.col("activo"))
    append_new_rows(spark, active.select("area_id", F.col("nombre").alias("area_name"), "snapshot_at"),
                    areas_path, ["area_id"], ["snapshot_at"], schema=None)
    areas_df = spark.read.parquet(areas_path).select("area_id", "area_name")
    occ = cat.product_occurrences(catalog)
    loaded = occ.join(areas_df.select("area_id"), on="area_id", how="left_semi")
    append_new_rows(spark, loaded, products_path, ["area_id", "product_id"], ["snapshot_at", "pos"])
    products_df = spark.read.parquet(products_path).select("area_id", "product_id", "product_name")
    return areas_df, products_df


def _load_fresh(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    work = new_work_dir(spark, "catalog")
    return load_catalog_into(spark, _catalog(spark, folder), f"{work}/areas", f"{work}/area_products")


def catalog_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed payloads into a fresh areas table and return it."""
    return _load_fresh(spark, folder)[0]


def catalog_area_products(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed payloads into fresh catalog tables and return the area products."""
    return _load_fresh(spark, folder)[1]


def list_products(spark: SparkSession, folder: str) -> DataFrame:
    """Every area product with its area name."""
    areas_df, products_df = catalog_tables(spark, folder)
    return cat.list_products(products_df, areas_df)


def area_with_products(spark: SparkSession, folder: str, area_id: int | None = None) -> DataFrame:
    """Each area (or one) with its products nested and sorted by id."""
    areas_df, products_df = catalog_tables(spark, folder)
    return cat.area_with_products(areas_df, products_df, area_id)


def product_name_lookup(spark: SparkSession, folder: str, area_id: int | None = None,
                        product_id: int | None = None) -> DataFrame:
    """Name of a product within an area; all pairs by default."""
    _, products_df = catalog_tables(spark, folder)
    return cat.product_name_lookup(products_df, area_id, product_id)


def area_by_name(spark: SparkSession, folder: str, area_name: str | None = None) -> DataFrame:
    """Areas with the given exact name; by default the name of the lowest area id."""
    areas_df, _ = catalog_tables(spark, folder)
    if area_name is None:
        first = areas_df.orderBy("area_id").select("area_name").limit(1).collect()
        if not first:
            return areas_df.limit(0)
        area_name = first[0][0]
    return cat.area_by_name(areas_df, area_name)


def plan_image_requests(spark: SparkSession, folder: str, start_date=None, end_date=None,
                        as_of=None, area_name: str | None = None) -> DataFrame:
    """Requests for a window; without dates, the incremental load as of the latest payload day."""
    catalog = _catalog(spark, folder)
    if start_date is None and end_date is None and as_of is None:
        as_of = catalog.agg(F.max(utc_date("snapshot_at"))).first()[0]
    return cat.plan_image_requests(cat.areas(catalog), cat.area_products(catalog),
                                   start_date, end_date, as_of, area_name)


def image_download_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Direct download URLs for successful imagery responses."""
    return cat.image_download_urls(read_table(spark, folder, "image_responses"))


def etags_in_range(spark: SparkSession, folder: str, start=None, end=None,
                   area_id: int | None = None, product_id: int | None = None) -> DataFrame:
    """Image etags of area products in an inclusive time range, newest first."""
    return cat.etags_in_range(read_table(spark, folder, "image_index"), start, end, area_id, product_id)


def orphan_image_index_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Image-index rows whose area or area product is not catalogued."""
    areas_df, products_df = catalog_tables(spark, folder)
    return cat.orphan_image_index_rows(read_table(spark, folder, "image_index"), areas_df, products_df)


# ---------------------------------------------------------------------------
# DuckDB statements of what the jobs above return, over views named after the tables.
# ---------------------------------------------------------------------------

CATALOG_TABLES_SQL = """
areas AS (
  SELECT area_id, area_name FROM (
    SELECT area_id, nombre AS area_name,
           row_number() OVER (PARTITION BY area_id ORDER BY snapshot_at) AS rn
    FROM imagery_catalog WHERE activo) WHERE rn = 1),
occ AS (
  SELECT area_id, snapshot_at, p.id AS product_id, p.nombre AS product_name, pos
  FROM (SELECT area_id, snapshot_at, unnest(products) AS p,
               generate_subscripts(products, 1) AS pos
        FROM imagery_catalog WHERE activo)
  WHERE p.id IS NOT NULL),
area_products AS (
  SELECT area_id, product_id, product_name FROM (
    SELECT *, row_number() OVER (PARTITION BY area_id, product_id ORDER BY snapshot_at, pos) AS rn
    FROM occ) WHERE rn = 1)"""

CATALOG_AREAS_SQL = f"WITH {CATALOG_TABLES_SQL} SELECT * FROM areas"

CATALOG_AREA_PRODUCTS_SQL = f"WITH {CATALOG_TABLES_SQL} SELECT * FROM area_products"

LIST_PRODUCTS_SQL = f"""WITH {CATALOG_TABLES_SQL}
SELECT p.area_id, p.product_id, p.product_name, a.area_name
FROM area_products p JOIN areas a ON p.area_id = a.area_id"""

AREA_WITH_PRODUCTS_SQL = f"""WITH {CATALOG_TABLES_SQL}
SELECT a.area_id, a.area_name,
       coalesce((SELECT list({{'product_id': p.product_id, 'product_name': p.product_name}}
                             ORDER BY p.product_id, p.product_name)
                 FROM area_products p WHERE p.area_id = a.area_id), []) AS products
FROM areas a"""

PRODUCT_NAME_LOOKUP_SQL = f"WITH {CATALOG_TABLES_SQL} SELECT * FROM area_products"

AREA_BY_NAME_SQL = f"""WITH {CATALOG_TABLES_SQL}
SELECT area_id, area_name FROM areas
WHERE area_name = (SELECT area_name FROM areas ORDER BY area_id LIMIT 1)"""

PLAN_IMAGE_REQUESTS_SQL = f"""WITH {CATALOG_TABLES_SQL},
w AS (SELECT CAST(timezone('UTC', max(snapshot_at)) AS DATE) AS as_of FROM imagery_catalog)
SELECT p.area_id, p.product_id, p.product_name, a.area_name,
       CAST(w.as_of - INTERVAL 10 DAYS AS DATE) AS date_from, w.as_of AS date_to
FROM area_products p JOIN areas a ON p.area_id = a.area_id, w"""

IMAGE_DOWNLOAD_URLS_SQL = f"""
WITH r AS (
  SELECT request_id, area_id, product_id,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                   AND json_type(body, '$.download_link') = 'VARCHAR'
              THEN json_extract_string(body, '$.download_link') END AS link
  FROM image_responses WHERE status = 200)
SELECT request_id, area_id, product_id, string_split(link, '/')[-2] AS file_id,
       '{cat.DOWNLOAD_URL_PREFIX}' || string_split(link, '/')[-2] || '{cat.DOWNLOAD_URL_SUFFIX}' AS download_url
FROM r WHERE link IS NOT NULL AND len(string_split(link, '/')) >= 2"""

ETAGS_IN_RANGE_SQL = """
SELECT area_id, product_id, date_time, image_etag FROM image_index
ORDER BY date_time DESC, area_id, product_id"""

ORPHAN_IMAGE_INDEX_ROWS_SQL = f"""WITH {CATALOG_TABLES_SQL}
SELECT i.product_id, i.area_id, i.date_time, i.image_etag,
       CASE WHEN a.area_id IS NULL THEN 'unknown_area' ELSE 'unknown_product' END AS reason
FROM image_index i
LEFT JOIN areas a ON i.area_id = a.area_id
LEFT JOIN area_products p ON i.area_id = p.area_id AND i.product_id = p.product_id
WHERE a.area_id IS NULL OR p.product_id IS NULL"""
