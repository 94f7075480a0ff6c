"""File sources: the station list as JSON, report spreadsheets and loose images."""

from __future__ import annotations

import csv
import io
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from milpa import schemas
from milpa.session import ship_to_workers

STATION_JSON = StructType([
    StructField("station_id", IntegerType(), True),
    StructField("name", StringType(), True),
    StructField("latitude", StringType(), True),
    StructField("longitude", StringType(), True),
    StructField("altitude", StringType(), True),
    StructField("stratum", StringType(), True),
])

# Column headers of a station report file, in file order, and the landed name of each.
REPORT_HEADERS = {
    "Estacion": "estacion", "Fecha": "fecha", "temperatura": "temperatura",
    "radiacion": "radiacion", "humedad relativa": "humedad_relativa",
    "precipitacion": "precipitacion", "velocidad viento": "velocidad_viento",
    "mojadura": "mojadura", "direccion viento": "direccion_viento", "eto": "eto",
    "indice calor": "indice_calor",
}


def read_station_catalog(spark: SparkSession, path: str) -> DataFrame:
    """A JSON array of station objects, one entry per element, numbered in file order.

    Numbers are read as text so that a JSON integer coordinate survives; the
    station load casts them. ``entry_no`` counts the elements of all files in
    ``path``, file by file in path order.
    """
    raw = (spark.read.schema(STATION_JSON).option("multiLine", True).json(path)
           .withColumns({"_file": F.col("_metadata.file_path"), "_at": F.monotonically_increasing_id()}))
    place = F.row_number().over(Window.partitionBy("_file").orderBy("_at"))
    sizes = raw.groupBy("_file").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_file")) - F.col("_n")
    numbered = (raw.withColumn("_place", place).join(sizes.select("_file", before.alias("_before")), "_file")
                .withColumn("entry_no", (F.col("_before") + F.col("_place")).cast("int")))
    return numbered.select(
        "station_id", "entry_no", "name",
        F.col("latitude").try_cast("double").alias("latitude"),
        F.col("longitude").try_cast("double").alias("longitude"),
        F.col("altitude").try_cast("double").alias("altitude"),
        "stratum",
    )


def read_report_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Headed report CSV files in the landed report layout.

    Every cell stays text; ``file_name`` is the source file and ``row_no`` the
    row's position in it (1-based), recovered from the file's line order.
    """
    header_schema = StructType([StructField(h, StringType(), True) for h in REPORT_HEADERS])
    raw = (spark.read.schema(header_schema).option("header", True).option("encoding", "UTF-8")
           .csv(paths)
           .withColumn("file_name", F.input_file_name())
           .withColumn("_pos", F.monotonically_increasing_id()))
    for header, name in REPORT_HEADERS.items():
        raw = raw.withColumnRenamed(header, name)
    row_no = F.row_number().over(Window.partitionBy("file_name").orderBy("_pos"))
    return raw.withColumn("row_no", row_no.cast("int")).select(
        *[f.name for f in schemas.STATION_REPORTS.fields])


def csv_report(content: bytes) -> pd.DataFrame | None:
    """Cells of one report file in CSV, under its column names; None if the first line lacks a report column.

    UTF-8, perhaps with a byte-order mark. Blank lines are no rows, and cells that a
    line lacks at its end are empty.
    """
    csv.field_size_limit(max(len(content), 1 << 17))
    lines = csv.reader(io.StringIO(content.decode("utf-8-sig", "replace"), newline=""))
    header = next(lines, [])
    if not set(REPORT_HEADERS) <= set(header):
        return None
    rows = [(line + [""] * len(header))[:len(header)] for line in lines if "".join(line).strip() or len(line) > 1]
    return pd.DataFrame(rows, columns=header, dtype=object)


def report_file_rows(files: DataFrame, decoder: Callable[[bytes], pd.DataFrame | None] = csv_report) -> DataFrame:
    """Rows of landed report files (``path``, ``content``) in the landed report layout.

    ``file_name`` is the path and ``row_no`` counts a file's rows from 1. A file that
    ``decoder`` gives None for, or that lacks a report column, gives a single row
    without ``row_no``. For spreadsheets pass a decoder that returns the first sheet,
    with an Excel engine on the workers. Tasks hold one file at a time.
    """
    names = schemas.STATION_REPORTS.fieldNames()

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                frame = decoder(bytes(content))
                if frame is None or not set(REPORT_HEADERS) <= set(frame.columns):
                    yield pd.DataFrame([{"file_name": path}], columns=names, dtype=object)
                    continue
                cells = frame.loc[:, ~frame.columns.duplicated()][list(REPORT_HEADERS)].rename(columns=REPORT_HEADERS)
                cells = cells.astype(object).where(cells.notna(), None).map(lambda v: v if v is None else str(v))
                yield cells.assign(file_name=path, row_no=range(1, len(cells) + 1))[names].astype(object)

    ship_to_workers(files.sparkSession)
    return files.select("path", "content").mapInPandas(decode, schemas.STATION_REPORTS)


def read_report_xls(spark: SparkSession, path: str,
                      decoder: Callable[[bytes], pd.DataFrame],
                      glob: str = "*.xls") -> DataFrame:
    """Report spreadsheets decoded inside tasks by ``decoder``.

    ``decoder`` turns one file's bytes into a pandas frame with the report
    headers (for ``.xls`` files, ``lambda b: pd.read_excel(io.BytesIO(b))``
    with an Excel engine installed on the workers). Each file is one task
    input; files are never gathered on the driver.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", True).load(path).select("path", "content"))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file_name, content in zip(batch["path"], batch["content"]):
                frame = decoder(bytes(content)).rename(columns=REPORT_HEADERS)
                out = pd.DataFrame({"file_name": file_name,
                                    "row_no": range(1, len(frame) + 1)})
                for cell in ["estacion", "fecha", *schemas.REPORT_CELLS]:
                    values = frame[cell] if cell in frame else pd.Series([None] * len(frame))
                    out[cell] = [None if pd.isna(v) else str(v) for v in values]
                yield out

    ship_to_workers(spark)
    return files.mapInPandas(decode, schemas.STATION_REPORTS)


def read_image_files(spark: SparkSession, path: str, glob: str = "*.tif") -> DataFrame:
    """Loose image objects under ``path`` as (object_key, size, last_modified, content).

    The key is the path below ``path``. Selecting only metadata columns keeps
    the listing from reading the bytes.
    """
    root = path.rstrip("/") + "/"
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", True).load(path))
    key = F.substring_index(F.col("path"), root.split("://")[-1], -1)
    return files.select(key.alias("object_key"), F.col("length").alias("size"),
                        F.col("modificationTime").alias("last_modified"), "content")
