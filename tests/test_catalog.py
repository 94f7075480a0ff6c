"""Catalog tables, lookups, request planning and download URLs."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import assert_same_rows
from milpa.operators import catalog as cat
from milpa.plans import catalog as jobs
from milpa.schemas import IMAGE_RESPONSES, IMAGERY_CATALOG

UTC = dt.timezone.utc

CASES = [
    (jobs.catalog_areas, jobs.CATALOG_AREAS_SQL, False),
    (jobs.catalog_area_products, jobs.CATALOG_AREA_PRODUCTS_SQL, False),
    (jobs.list_products, jobs.LIST_PRODUCTS_SQL, False),
    (jobs.area_with_products, jobs.AREA_WITH_PRODUCTS_SQL, False),
    (jobs.product_name_lookup, jobs.PRODUCT_NAME_LOOKUP_SQL, False),
    (jobs.area_by_name, jobs.AREA_BY_NAME_SQL, False),
    (jobs.plan_image_requests, jobs.PLAN_IMAGE_REQUESTS_SQL, False),
    (jobs.image_download_urls, jobs.IMAGE_DOWNLOAD_URLS_SQL, False),
    (jobs.etags_in_range, jobs.ETAGS_IN_RANGE_SQL, True),
    (jobs.orphan_image_index_rows, jobs.ORPHAN_IMAGE_INDEX_ROWS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql, ordered):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql, ordered=ordered)


def _t(*a):
    return dt.datetime(*a, tzinfo=UTC)


def _catalog(spark):
    """Area payload rows made up for the test."""
    def p(i, n):
        return (i, n, "t")
    rows = [
        (_t(2024, 9, 1), 1, "Norte", "T", True, [p(10, "ndvi"), p(11, None), p(10, "otro")]),
        (_t(2024, 11, 1), 1, "Norte nuevo", "T", True, [p(12, "msi")]),
        (_t(2024, 9, 1), 2, "Sur", "T", False, [p(20, "ndvi")]),
        (_t(2024, 11, 1), 2, "Sur", "T", True, None),
        (_t(2024, 11, 1), 3, "Este", "T", True, [p(10, "ndvi_este")]),
    ]
    return spark.createDataFrame(rows, IMAGERY_CATALOG)


def test_insert_if_absent_rules(spark, scratch):
    catalog = _catalog(spark)
    areas_df, products_df = jobs.load_catalog_into(spark, catalog, f"{scratch}/a", f"{scratch}/p")
    assert sorted(map(tuple, areas_df.collect())) == [(1, "Norte"), (2, "Sur"), (3, "Este")]
    assert sorted(map(tuple, products_df.collect())) == [
        (1, 10, "ndvi"), (1, 11, None), (1, 12, "msi"), (3, 10, "ndvi_este")]
    again = jobs.load_catalog_into(spark, catalog, f"{scratch}/a", f"{scratch}/p")
    assert again[0].count() == 3 and again[1].count() == 4
    nested = {r.area_id: r.products for r in cat.area_with_products(areas_df, products_df).collect()}
    assert nested[2] == [] and [x.product_id for x in nested[1]] == [10, 11, 12]
    assert cat.area_with_products(areas_df, products_df, 99).count() == 0
    assert cat.product_name_lookup(products_df, 3, 11).count() == 0
    assert cat.area_by_name(areas_df, "norte").count() == 0


def test_only_a_catalog_without_rows_is_an_error(spark, scratch):
    """A landing of inactive areas alone adds nothing, also next to one with active areas."""
    def load(rows, name):
        landed = spark.createDataFrame(rows, IMAGERY_CATALOG)
        tables = jobs.load_catalog_into(spark, landed, f"{scratch}/{name}/areas", f"{scratch}/{name}/products")
        return [sorted(map(tuple, t.collect())) for t in tables]

    inactive = (_t(2024, 9, 1), 1, "Norte", "T", False, [(7, "NDVI", "T")])
    active = (_t(2024, 9, 2), 2, "Sur", "T", True, [(8, "NDVI", "T")])
    assert load([inactive], "inactive") == [[], []]
    assert load([inactive, active], "both") == [[(2, "Sur")], [(2, 8, "NDVI")]]
    with pytest.raises(cat.EmptyCatalogError):
        load([], "none")


def test_request_window_rules(spark):
    catalog = _catalog(spark)
    areas_df, products_df = cat.areas(catalog), cat.area_products(catalog)
    plan = cat.plan_image_requests(areas_df, products_df, "2024-10-13", "2024-10-01")
    rows = plan.collect()
    assert len(rows) == 4 and rows[0].date_from == dt.date(2024, 10, 1)
    with pytest.raises(ValueError):
        cat.plan_image_requests(areas_df, products_df, "2024-10-01", "2024-10-14")
    inc = cat.plan_image_requests(areas_df, products_df, as_of="2024-10-20", area_name="Este").collect()
    assert [(r.area_id, r.product_id, r.date_from) for r in inc] == [(3, 10, dt.date(2024, 10, 10))]


def test_download_urls(spark):
    # Responses and links made up for the test.
    rows = [
        (1, _t(2024, 1, 1), 1, 1, "n", "2024-01-01", "2024-01-02", 200,
         '{"download_link": "https://host/file/d/ABC/view?usp=sharing"}'),
        (2, _t(2024, 1, 1), 1, 1, "n", "2024-01-01", "2024-01-02", 200, '{"estado": "procesando"}'),
        (3, _t(2024, 1, 1), 1, 1, "n", "2024-01-01", "2024-01-02", 500, "Internal Server Error"),
        (4, _t(2024, 1, 1), 1, 1, "n", "2024-01-01", "2024-01-02", 429, None),
        (5, _t(2024, 1, 1), 1, 1, "n", "2024-01-01", "2024-01-02", 200, '{"download_link": 5}'),
        (6, _t(2024, 1, 1), 1, 1, "n", "2024-01-01", "2024-01-02", 200, '{"download_link": "sinbarra"}'),
    ]
    out = cat.image_download_urls(spark.createDataFrame(rows, IMAGE_RESPONSES)).collect()
    assert [(r.request_id, r.file_id) for r in out] == [(1, "ABC")]
    assert out[0].download_url == cat.DOWNLOAD_URL_PREFIX + "ABC" + cat.DOWNLOAD_URL_SUFFIX


def test_parse_raw_payloads(spark):
    # Made-up payloads in the imagery service's shape.
    areas_body = ('{"areas": [{"id": 1, "nombre": "Norte", "titulo": "N", "activo": true},'
                  ' {"id": 2, "nombre": "Sur", "titulo": "S", "activo": false}]}')
    areas_df = cat.parse_areas(spark.createDataFrame([("2024-09-01", areas_body)], "landed string, body string"))
    assert [(r.landed, r.area_id, r.area_name) for r in areas_df.collect()] == [("2024-09-01", 1, "Norte")]
    products_body = '[{"id": 10, "nombre": "ndvi", "titulo": "Indice"}, {"id": 11, "nombre": "msi", "titulo": "M"}]'
    products = cat.parse_products(spark.createDataFrame([(1, products_body)], "area_id int, body string"))
    assert [(r.area_id, r.pos, r.product_id, r.product_name) for r in products.collect()] == [
        (1, 0, 10, "ndvi"), (1, 1, 11, "msi")]
    assert cat.list_areas(areas_df).columns == ["area_id", "area_name"]
