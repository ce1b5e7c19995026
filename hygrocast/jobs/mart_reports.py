"""Reports over the 15-minute mart and the site inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hygrocast.jobs import common
from hygrocast.operators import reports
from hygrocast.operators.sensors import select_sensors
from hygrocast.sources.tables import read_table


def daily_room_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily minimum, mean and maximum of every mart sensor."""
    return reports.daily_climate(common.mart(spark, data_dir))


def hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly means of the 15-minute mart."""
    return reports.hourly_rollup(common.mart(spark, data_dir))


def sensor_gap_report(spark: SparkSession, data_dir: str, min_missing: int = 4) -> DataFrame:
    """Outages of mart sensors longer than ``min_missing`` buckets."""
    return reports.sensor_gaps(common.mart(spark, data_dir), min_missing)


def site_sensor_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: rooms, registered sensors by kind, mart names and whether a pair exists."""
    mart = common.mart(spark, data_dir)
    return reports.site_inventory(read_table(spark, data_dir, "sites"), read_table(spark, data_dir, "rooms"),
                                  read_table(spark, data_dir, "sensors"), mart, select_sensors(mart))
