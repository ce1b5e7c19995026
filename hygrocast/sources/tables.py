"""Declared schemas and readers for the stored tables.

Each reader selects the declared columns by name, so Parquet prunes
everything else, and applies the normalisations every job relies on:
decimals become doubles, NaN becomes null, and timestamps are UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hygrocast.session import use_utc

SITES = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("site_name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("time_zone", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

ROOMS = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("room", T.StringType()),
    T.StructField("is_cold_room", T.BooleanType()),
    T.StructField("wall_offset_c", T.DoubleType()),
    T.StructField("rh_threshold", T.DoubleType()),
    T.StructField("floor_level", T.IntegerType()),
])

SENSORS = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("room", T.StringType()),
    T.StructField("clean_sensor_name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("device_model", T.StringType()),
    T.StructField("installed_at", T.TimestampType()),
    T.StructField("removed_at", T.TimestampType()),
])

SENSOR_DATA = T.StructType([
    T.StructField("time", T.TimestampType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("metric", T.StringType()),
])

RAW_SENSOR_EVENTS = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("kafka_timestamp", T.TimestampType()),
])

CLIMATE_MART = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("bucket_15min", T.TimestampType()),
    T.StructField("clean_sensor_name", T.StringType()),
    T.StructField("avg_value", T.DecimalType(12, 4)),
])

WEATHER_RESPONSES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("past_days", T.IntegerType()),
    T.StructField("start_epoch", T.LongType()),
    T.StructField("end_epoch", T.LongType()),
    T.StructField("temperature_2m", T.ArrayType(T.FloatType())),
    T.StructField("relative_humidity_2m", T.ArrayType(T.FloatType())),
    T.StructField("direct_radiation", T.ArrayType(T.FloatType())),
])

FORECAST_LOG = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("target_timestamp", T.TimestampNTZType()),
    T.StructField("room_sensor", T.StringType()),
    T.StructField("predicted_temp", T.DoubleType()),
    T.StructField("predicted_hum", T.DoubleType()),
])

SCHEMAS = {
    "sites": SITES,
    "rooms": ROOMS,
    "sensors": SENSORS,
    "sensor_data": SENSOR_DATA,
    "raw_sensor_events": RAW_SENSOR_EVENTS,
    "climate_mart": CLIMATE_MART,
    "weather_responses": WEATHER_RESPONSES,
    "forecast_log": FORECAST_LOG,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a stored table: ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared column names and types."""
    use_utc(spark)
    schema = SCHEMAS[name]
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def null_nan(c) -> F.Column:
    """NaN becomes null; other values pass unchanged."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def read_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15-minute mart with ``avg_value`` as double (NaN read as null)."""
    return mart_as_double(read_table(spark, data_dir, "climate_mart"))


def mart_as_double(mart: DataFrame) -> DataFrame:
    """Decimal means become doubles, NaN becomes null."""
    return mart.withColumn("avg_value", null_nan(F.col("avg_value").cast("double")))
