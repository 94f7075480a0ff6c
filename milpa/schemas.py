"""Declared schemas of the landed tables and of the tables the library builds.

Schemas are always given to readers; nothing is inferred at run time.
"""

from pyspark.sql.types import (
    ArrayType, BinaryType, BooleanType, DateType, DoubleType, FloatType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampType,
)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


MEASURES = [
    "temperature", "radiation", "relative_humidity", "precipitation",
    "wind_speed", "wetness", "wind_direction", "heat_index",
]

WEATHER_STATIONS = _struct(
    ("station_id", IntegerType()), ("entry_no", IntegerType()), ("name", StringType()),
    ("latitude", DoubleType()), ("longitude", DoubleType()), ("altitude", DoubleType()),
    ("stratum", StringType()),
)

STATIONS = _struct(
    ("station_id", IntegerType()), ("name", StringType()), ("latitude", DoubleType()),
    ("longitude", DoubleType()), ("altitude", IntegerType()), ("stratum", StringType()),
)

REGISTERS = _struct(
    ("station_id", IntegerType()), ("date_time", TimestampType()),
    *[(m, DoubleType()) for m in MEASURES],
)

STATION_MESSAGES = _struct(
    ("seq", LongType()), ("station_id", IntegerType()), ("received_at", TimestampType()),
    ("body", StringType()),
)

REPORT_CELLS = [
    "temperatura", "radiacion", "humedad_relativa", "precipitacion", "velocidad_viento",
    "mojadura", "direccion_viento", "eto", "indice_calor",
]

STATION_REPORTS = _struct(
    ("file_name", StringType()), ("row_no", IntegerType()), ("estacion", StringType()),
    ("fecha", StringType()), *[(c, StringType()) for c in REPORT_CELLS],
)

CATALOG_PRODUCT = _struct(("id", IntegerType()), ("nombre", StringType()), ("titulo", StringType()))

IMAGERY_CATALOG = _struct(
    ("snapshot_at", TimestampType()), ("area_id", IntegerType()), ("nombre", StringType()),
    ("titulo", StringType()), ("activo", BooleanType()),
    ("products", ArrayType(CATALOG_PRODUCT, True)),
)

AREAS = _struct(("area_id", IntegerType()), ("area_name", StringType()))

AREA_PRODUCTS = _struct(
    ("area_id", IntegerType()), ("product_id", IntegerType()), ("product_name", StringType()),
)

IMAGE_RESPONSES = _struct(
    ("request_id", LongType()), ("requested_at", TimestampType()), ("area_id", IntegerType()),
    ("product_id", IntegerType()), ("product_name", StringType()), ("date_from", StringType()),
    ("date_to", StringType()), ("status", IntegerType()), ("body", StringType()),
)

IMAGE_ARCHIVES = _struct(
    ("path", StringType()), ("request_id", LongType()), ("area_id", IntegerType()),
    ("product_id", IntegerType()), ("landed_at", TimestampType()), ("length", LongType()),
    ("content", BinaryType()),
)

IMAGE_STORE = _struct(
    ("object_key", StringType()), ("bucket", StringType()), ("last_modified", TimestampType()),
    ("size", LongType()), ("content", BinaryType()),
)

IMAGE_INDEX = _struct(
    ("product_id", IntegerType()), ("area_id", IntegerType()), ("date_time", TimestampType()),
    ("image_etag", StringType()),
)

STORED_IMAGES = _struct(
    ("area_id", IntegerType()), ("product_id", IntegerType()), ("image_date", DateType()),
    ("object_key", StringType()), ("tier", StringType()), ("image_etag", StringType()),
    ("size", LongType()), ("content", BinaryType()), ("landed_at", TimestampType()), ("path", StringType()),
    ("member_pos", IntegerType()),
)

IMAGE_REFUSALS = _struct(("path", StringType()), ("member", StringType()), ("reason", StringType()))

LANDED_FILES = _struct(
    ("path", StringType()), ("modified_at", TimestampType()), ("length", LongType()), ("content", BinaryType()),
)

LEAF_PHOTOS = _struct(
    ("photo_id", LongType()), ("uploaded_at", TimestampType()), ("file_name", StringType()),
    ("content_type", StringType()), ("content", BinaryType()),
)

LEAF_SAMPLES = _struct(
    ("sample_id", LongType()), ("labelled_at", TimestampType()), ("label", StringType()), ("content", BinaryType()),
)

EMBEDDINGS = StructType([
    StructField("vec_id", LongType(), True),
    StructField("embedding", ArrayType(FloatType(), True), True),
    StructField("label", IntegerType(), True),
])

LANDED = {
    "weather_stations": WEATHER_STATIONS,
    "station_registers": REGISTERS,
    "station_messages": STATION_MESSAGES,
    "station_reports": STATION_REPORTS,
    "imagery_catalog": IMAGERY_CATALOG,
    "image_responses": IMAGE_RESPONSES,
    "image_archives": IMAGE_ARCHIVES,
    "image_store": IMAGE_STORE,
    "image_index": IMAGE_INDEX,
    "leaf_photos": LEAF_PHOTOS,
    "leaf_samples": LEAF_SAMPLES,
    "report_files": LANDED_FILES,
    "image_files": LANDED_FILES,
    "embeddings": EMBEDDINGS,
}
