"""Landed Parquet tables, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from milpa import schemas


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder of landed Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read landed table ``name`` from ``folder`` with its declared schema.

    The scan is lazy: later ``select`` and ``filter`` calls prune columns and
    push predicates into the Parquet reader.
    """
    reader = spark.read
    schema = schemas.LANDED.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))
