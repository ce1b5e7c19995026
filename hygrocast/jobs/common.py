"""Shared loading for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hygrocast.operators.sensors import require_selection, select_sensors
from hygrocast.operators.weather import weather_series
from hygrocast.session import new_location
from hygrocast.sources.tables import read_mart, read_table


def mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_mart(spark, data_dir)


def sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sites")


def outdoor_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_series(read_table(spark, data_dir, "weather_responses"))


def selection(spark: SparkSession, data_dir: str, temp_key: str = "temperatur",
              hum_key: str = "feuchtigkeit") -> DataFrame:
    """The per-site sensor pair, checked to be non-empty and cached (one row per site)."""
    sel = select_sensors(mart(spark, data_dir), temp_key, hum_key).cache()
    return require_selection(sel)


def store(df: DataFrame, spark: SparkSession, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table in a fresh folder and read it back.

    Storing cuts the lineage (a lost executor recomputes from the table,
    not from the sources) and lets later steps reuse the result.
    """
    path = new_location(spark, name)
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return spark.read.parquet(path)
