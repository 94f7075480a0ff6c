"""Image expressions: member dates, object keys, key dates, tiers, etags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from milpa.functions.time import utc_date


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def member_date(name: Column | str) -> Column:
    """Date of a ZIP member named 'YYYYMMDD.ext' (text before the first dot), or null."""
    stem = F.substring_index(_col(name), ".", 1)
    y, m, d = (F.substring(stem, 1, 4).cast("int"), F.substring(stem, 5, 2).cast("int"),
               F.substring(stem, 7, 2).cast("int"))
    ts = F.try_make_timestamp(y, m, d, F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    return F.when(stem.rlike(r"^[0-9]{8}\z"), utc_date(ts))


def image_key(area_name: Column | str, product_name: Column | str, day: Column | str) -> Column:
    """Object key '{area}/{product}/{YYYY-MM-DD}.tif' (null if a part is null)."""
    return F.concat(_col(area_name), F.lit("/"), _col(product_name), F.lit("/"),
                    F.date_format(_col(day), "yyyy-MM-dd"), F.lit(".tif"))


def download_name(area_name: Column | str, product_name: Column | str, day: Column | str) -> Column:
    """Download file name '{area}_{product}_{YYYY-MM-DD}.tif' (null if a part is null)."""
    return F.concat(_col(area_name), F.lit("_"), _col(product_name), F.lit("_"),
                    F.date_format(_col(day), "yyyy-MM-dd"), F.lit(".tif"))


def key_parts(key: Column | str) -> tuple[Column, Column, Column]:
    """(area_name, product_name, file) of a key 'area/product/file'."""
    k = _col(key)
    return (F.split_part(k, F.lit("/"), F.lit(1)), F.split_part(k, F.lit("/"), F.lit(2)),
            F.regexp_extract(k, r"^[^/]*/[^/]*/(.*)$", 1))


def key_date(key: Column | str) -> Column:
    """The file part of a key up to its first dot read as YYYY-MM-DD, or null."""
    _, _, file_part = key_parts(key)
    return stem_date(F.substring_index(file_part, ".", 1))


def stem_date(stem: Column) -> Column:
    """Text that is exactly YYYY-MM-DD and a real date, as that date, or null."""
    parts = [F.split_part(stem, F.lit("-"), F.lit(i)).cast("int") for i in (1, 2, 3)]
    ts = F.try_make_timestamp(*parts, F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    return F.when(stem.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), utc_date(ts))


def storage_tier(day: Column | str, year_partition: int) -> Column:
    """'cold' for a date before 1 January of ``year_partition``, else 'hot'."""
    return F.when(F.year(_col(day)) < F.lit(year_partition), F.lit("cold")).otherwise(F.lit("hot"))


def content_etag(content: Column | str) -> Column:
    """Lower-case hex MD5 of the bytes, unquoted."""
    return F.md5(_col(content))


def normalized_etag(etag: Column | str) -> Column:
    """A stored etag without surrounding double quotes, in lower case."""
    return F.lower(F.regexp_replace(_col(etag), r'^"|"$', ""))
