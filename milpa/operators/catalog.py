"""Imagery catalog: areas, area products, lookups, request planning and responses.

Landed payloads hold one area per row (``nombre``, ``activo`` and a nested
``products`` list). Only active rows count. Areas and products are
insert-if-absent: the first active occurrence in ``snapshot_at`` order (then
list order for products) names them, and later renames are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milpa.functions.json_text import only_json
from milpa.functions.time import as_timestamp, request_window
from milpa.operators.tables import first_per_key

# Direct-download address for a shared-drive file id: prefix, file id, suffix.
DOWNLOAD_URL_PREFIX = "https://drive.usercontent.google.com/uc?id="
DOWNLOAD_URL_SUFFIX = "&export=download"


AREA_PAYLOAD = "areas array<struct<id:int,nombre:string,titulo:string,activo:boolean>>"
PRODUCT_PAYLOAD = "array<struct<id:int,nombre:string,titulo:string>>"


def parse_areas(payloads: DataFrame, body: str = "body") -> DataFrame:
    """Active areas from raw area payloads ``{"areas": [{id, nombre, titulo, activo}]}``.

    Keeps every other column of ``payloads`` (for instance the landing time)
    and adds area_id, area_name and title, one row per active area.
    """
    others = [c for c in payloads.columns if c != body]
    areas_col = F.from_json(F.col(body), AREA_PAYLOAD)["areas"]
    rows = payloads.select(*others, F.explode(areas_col).alias("_a"))
    return rows.filter(F.col("_a.activo")).select(
        *others, F.col("_a.id").alias("area_id"), F.col("_a.nombre").alias("area_name"),
        F.col("_a.titulo").alias("title"))


def parse_products(payloads: DataFrame, body: str = "body") -> DataFrame:
    """Products of one area per row from raw product payloads (a JSON array of {id, nombre, titulo}).

    Keeps every other column (such as area_id) and adds product_id,
    product_name and title, with the list position as ``pos``.
    """
    others = [c for c in payloads.columns if c != body]
    rows = payloads.select(*others, F.posexplode(F.from_json(F.col(body), PRODUCT_PAYLOAD)))
    return rows.select(*others, "pos", F.col("col.id").alias("product_id"),
                       F.col("col.nombre").alias("product_name"), F.col("col.titulo").alias("title"))


def list_areas(areas_df: DataFrame) -> DataFrame:
    """Every area: area_id and area_name."""
    return areas_df.select("area_id", "area_name")


class EmptyCatalogError(ValueError):
    """Nothing has landed at all, not even inactive areas."""


def check_landed(catalog: DataFrame) -> None:
    """Raise if the landed catalog has no row."""
    if catalog.isEmpty():
        raise EmptyCatalogError("no area payload has landed")


def _active(catalog: DataFrame) -> DataFrame:
    return catalog.filter(F.col("activo"))


def areas(catalog: DataFrame) -> DataFrame:
    """The areas table: one row per area active at least once, named by its earliest active row."""
    active = _active(catalog).select("area_id", F.col("nombre").alias("area_name"), "snapshot_at")
    return first_per_key(active, ["area_id"], ["snapshot_at"]).select("area_id", "area_name")


def product_occurrences(catalog: DataFrame) -> DataFrame:
    """Each product of each active area row, with its snapshot time and list position."""
    active = _active(catalog).select("area_id", "snapshot_at", F.posexplode_outer("products"))
    return active.filter(F.col("col.id").isNotNull()).select(
        "area_id", F.col("col.id").alias("product_id"), F.col("col.nombre").alias("product_name"),
        "snapshot_at", "pos")


def area_products(catalog: DataFrame) -> DataFrame:
    """The area products table: one row per (area_id, product_id), named at first occurrence."""
    occ = product_occurrences(catalog)
    return first_per_key(occ, ["area_id", "product_id"], ["snapshot_at", "pos"]).select(
        "area_id", "product_id", "product_name")


def list_products(area_products_df: DataFrame, areas_df: DataFrame) -> DataFrame:
    """Every area product whose area exists, with the area name."""
    return area_products_df.join(areas_df, on="area_id", how="inner").select(
        "area_id", "product_id", "product_name", "area_name")


def area_with_products(areas_df: DataFrame, area_products_df: DataFrame,
                       area_id: int | None = None) -> DataFrame:
    """Each area (or one) with its products as an array sorted by product_id.

    An area without products gets an empty array (never a null element); an
    unknown area gives no row. Products are combined per area map-side.
    """
    if area_id is not None:
        areas_df = areas_df.filter(F.col("area_id") == F.lit(area_id))
        area_products_df = area_products_df.filter(F.col("area_id") == F.lit(area_id))
    nested = (area_products_df.groupBy("area_id")
              .agg(F.sort_array(F.collect_list(F.struct("product_id", "product_name"))).alias("products")))
    out = areas_df.join(nested, on="area_id", how="left")
    empty = F.array().cast("array<struct<product_id:int,product_name:string>>")
    return out.select("area_id", "area_name", F.coalesce("products", empty).alias("products"))


def product_name_lookup(area_products_df: DataFrame, area_id: int | None = None,
                        product_id: int | None = None) -> DataFrame:
    """Name of a product within an area; all pairs when both ids are None."""
    cond = F.lit(True)
    if area_id is not None:
        cond = cond & (F.col("area_id") == F.lit(area_id))
    if product_id is not None:
        cond = cond & (F.col("product_id") == F.lit(product_id))
    return area_products_df.filter(cond).select("area_id", "product_id", "product_name")


def area_by_name(areas_df: DataFrame, area_name: str) -> DataFrame:
    """Areas whose stored name equals ``area_name`` exactly (no trimming, case counts)."""
    return areas_df.filter(F.col("area_name") == F.lit(area_name)).select("area_id", "area_name")


def plan_image_requests(areas_df: DataFrame, area_products_df: DataFrame, start_date=None,
                        end_date=None, as_of=None, area_name: str | None = None) -> DataFrame:
    """One imagery request per area product of the chosen areas for a date window.

    The window is checked first (swap reversed dates; refuse spans over 12
    days). Requests pair each area only with its own products.
    """
    start, end = request_window(start_date, end_date, as_of)
    chosen = areas_df if area_name is None else area_by_name(areas_df, area_name)
    return list_products(area_products_df, chosen).select(
        "area_id", "product_id", "product_name", "area_name",
        F.lit(start).alias("date_from"), F.lit(end).alias("date_to"))


def image_download_urls(responses: DataFrame) -> DataFrame:
    """Direct download URLs for successful responses carrying a download link.

    The file id is the next-to-last '/' segment of ``download_link``; other
    responses give no row.
    """
    body = F.try_parse_json("body")
    link_v = F.try_variant_get(body, "$.download_link", "variant")
    link = F.try_variant_get(body, "$.download_link", "string")
    parts = F.split(link, "/")
    ok = ((F.col("status") == 200) & only_json("body") & F.schema_of_variant(body).startswith("OBJECT")
          & (F.schema_of_variant(link_v) == "STRING") & (F.size(parts) >= 2))
    file_id = F.try_element_at(parts, F.lit(-2))
    return (responses.filter(F.coalesce(ok, F.lit(False)))
            .select("request_id", "area_id", "product_id", file_id.alias("file_id"))
            .withColumn("download_url",
                        F.concat(F.lit(DOWNLOAD_URL_PREFIX), "file_id", F.lit(DOWNLOAD_URL_SUFFIX))))


def etags_in_range(index: DataFrame, start, end, area_id: int | None = None,
                   product_id: int | None = None, order: str | None = "desc") -> DataFrame:
    """Index rows of an area product with start <= date_time <= end, newest first."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("date_time") >= as_timestamp(start))
    if end is not None:
        cond = cond & (F.col("date_time") <= as_timestamp(end))
    if area_id is not None:
        cond = cond & (F.col("area_id") == F.lit(area_id))
    if product_id is not None:
        cond = cond & (F.col("product_id") == F.lit(product_id))
    out = index.filter(cond).select("area_id", "product_id", "date_time", "image_etag")
    if order == "desc":
        out = out.orderBy(F.col("date_time").desc(), "area_id", "product_id")
    elif order == "asc":
        out = out.orderBy("date_time", "area_id", "product_id")
    return out


def orphan_image_index_rows(index: DataFrame, areas_df: DataFrame,
                            area_products_df: DataFrame) -> DataFrame:
    """Index rows whose area, or (area, product) pair, is missing from the catalog."""
    known_area = areas_df.select("area_id").withColumn("_area", F.lit(True))
    known_pair = area_products_df.select("area_id", "product_id").withColumn("_pair", F.lit(True))
    tagged = (index.join(known_area, on="area_id", how="left")
              .join(known_pair, on=["area_id", "product_id"], how="left"))
    reason = (F.when(F.col("_area").isNull(), F.lit("unknown_area"))
              .when(F.col("_pair").isNull(), F.lit("unknown_product")))
    return (tagged.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("product_id", "area_id", "date_time", "image_etag", "reason"))
