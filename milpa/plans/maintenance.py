"""Cascading deletes of stations and of areas or area products.

Deleting a station removes its register rows; deleting an area removes its
products and their image-index rows; deleting an area product removes its
index rows, matched as the pair (area_id, product_id). Results are written to
a new location, never over the input. Deleting the same keys again changes
nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from milpa.operators.tables import delete_keys
from milpa.plans.catalog import catalog_tables
from milpa.plans.stations import station_table
from milpa.schemas import IMAGE_INDEX, REGISTERS
from milpa.session import new_work_dir
from milpa.sources.tables import read_table

_IDS = StructType([StructField("station_id", IntegerType(), False)])
_AREAS = StructType([StructField("area_id", IntegerType(), False)])
_PAIRS = StructType([StructField("area_id", IntegerType(), False),
                     StructField("product_id", IntegerType(), False)])


def delete_stations(stations: DataFrame, registers: DataFrame,
                    deleted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(stations, registers) without the deleted station ids."""
    ids = deleted.select("station_id").distinct()
    return delete_keys(stations, ids, ["station_id"]), delete_keys(registers, ids, ["station_id"])


def delete_areas(areas_df: DataFrame, area_products_df: DataFrame, index: DataFrame,
                 deleted_areas: DataFrame, deleted_pairs: DataFrame
                 ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(areas, area products, image index) without deleted areas and area products."""
    areas_gone = deleted_areas.select("area_id").distinct()
    pairs_gone = deleted_pairs.select("area_id", "product_id").distinct()
    keep_areas = delete_keys(areas_df, areas_gone, ["area_id"])
    keep_products = delete_keys(delete_keys(area_products_df, areas_gone, ["area_id"]),
                                pairs_gone, ["area_id", "product_id"])
    keep_index = delete_keys(delete_keys(index, areas_gone, ["area_id"]),
                             pairs_gone, ["area_id", "product_id"])
    return keep_areas, keep_products, keep_index


def cascade_delete_stations_into(spark: SparkSession, stations: DataFrame, registers: DataFrame,
                                 station_ids: Sequence[int], out_dir: str) -> DataFrame:
    """Write the station and register tables without ``station_ids`` below ``out_dir``."""
    deleted = spark.createDataFrame([(int(i),) for i in station_ids], _IDS)
    kept_stations, kept_registers = delete_stations(stations, registers, deleted)
    kept_stations.write.parquet(f"{out_dir}/stations")
    kept_registers.write.parquet(f"{out_dir}/station_registers")
    return spark.read.schema(REGISTERS).parquet(f"{out_dir}/station_registers")


def cascade_delete_areas_into(spark: SparkSession, areas_df: DataFrame, area_products_df: DataFrame,
                              index: DataFrame, area_ids: Sequence[int],
                              pairs: Sequence[tuple[int, int]], out_dir: str) -> DataFrame:
    """Write areas, area products and image index without the deleted keys below ``out_dir``."""
    gone_areas = spark.createDataFrame([(int(a),) for a in area_ids], _AREAS)
    gone_pairs = spark.createDataFrame([(int(a), int(p)) for a, p in pairs], _PAIRS)
    kept = delete_areas(areas_df, area_products_df, index, gone_areas, gone_pairs)
    for name, df in zip(["areas", "area_products", "image_index"], kept):
        df.write.parquet(f"{out_dir}/{name}")
    return spark.read.schema(IMAGE_INDEX).parquet(f"{out_dir}/image_index")


def cascade_delete_stations(spark: SparkSession, folder: str,
                            station_ids: Sequence[int] | None = None) -> DataFrame:
    """Delete stations (by default the lowest station id with registers) into a new location."""
    registers = read_table(spark, folder, "station_registers")
    if station_ids is None:
        station_ids = [registers.agg(F.min("station_id")).first()[0]]
    return cascade_delete_stations_into(spark, station_table(spark, folder), registers,
                                        station_ids, new_work_dir(spark, "delete-stations"))


def cascade_delete_areas(spark: SparkSession, folder: str, area_ids: Sequence[int] | None = None,
                         pairs: Sequence[tuple[int, int]] | None = None) -> DataFrame:
    """Delete areas and area products into a new location.

    By default the lowest indexed area is deleted, and so is the lowest
    indexed (area, product) pair among the other areas.
    """
    index = read_table(spark, folder, "image_index")
    if area_ids is None:
        area_ids = [index.agg(F.min("area_id")).first()[0]]
    if pairs is None:
        rest = index.filter(~F.col("area_id").isin(list(area_ids)))
        first = rest.orderBy("area_id", "product_id").select("area_id", "product_id").limit(1).collect()
        pairs = [tuple(first[0])] if first else []
    areas_df, products_df = catalog_tables(spark, folder)
    return cascade_delete_areas_into(spark, areas_df, products_df, index, area_ids, pairs,
                                     new_work_dir(spark, "delete-areas"))


CASCADE_DELETE_STATIONS_SQL = """
SELECT * FROM station_registers
WHERE station_id <> (SELECT min(station_id) FROM station_registers)"""

CASCADE_DELETE_AREAS_SQL = """
WITH a AS (SELECT min(area_id) AS area_id FROM image_index),
p AS (SELECT area_id, product_id FROM image_index
      WHERE area_id <> (SELECT area_id FROM a) ORDER BY area_id, product_id LIMIT 1)
SELECT i.* FROM image_index i
WHERE i.area_id <> (SELECT area_id FROM a)
  AND NOT EXISTS (SELECT 1 FROM p WHERE p.area_id = i.area_id AND p.product_id = i.product_id)"""
