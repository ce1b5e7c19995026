"""Streaming jobs run over a folder of stored records until the input is drained.

Each function starts its Structured Streaming query with a fresh
checkpoint, processes every file available (``availableNow``), and
returns the job's output table read back as a DataFrame.  Production
deployments start the same queries from ``hygrocast.streaming.jobs`` with
a Kafka source and a long-running trigger.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hygrocast.session import new_location
from hygrocast.sources.streams import reading_files, topic_files
from hygrocast.sources.tables import read_table
from hygrocast.streaming import jobs as sj
from hygrocast.streaming import outages as so


def _paths(spark: SparkSession, name: str, quarantine: bool = False) -> sj.StreamPaths:
    root = new_location(spark, name)
    return sj.StreamPaths(checkpoint=f"{root}/checkpoint", output=f"{root}/output",
                          quarantine=f"{root}/quarantine" if quarantine else None)


def stream_ingest(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Land the topic continuously; returns the landed readings."""
    paths = _paths(spark, "stream_ingest", quarantine=True)
    sj.start_ingest(topic_files(spark, data_dir), paths, now, available_now=True)
    return sj.landed(spark, paths)


def stream_room_means(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Topic records to 15-minute means per site and sensor name."""
    paths = _paths(spark, "stream_room_means")
    sj.start_room_means(topic_files(spark, data_dir), read_table(spark, data_dir, "sensors"), paths, now,
                        available_now=True)
    return sj.room_means(spark, paths)


def stream_mold_alert(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Humidity buckets above the room threshold, re-evaluated by each micro-batch that touches them."""
    paths = _paths(spark, "stream_mold_alert")
    alerts_path = paths.output.rsplit("/", 1)[0] + "/alerts"
    sj.start_room_means(topic_files(spark, data_dir), read_table(spark, data_dir, "sensors"), paths, now,
                        available_now=True, rooms=read_table(spark, data_dir, "rooms"), alerts_path=alerts_path)
    return sj.mold_alerts_from_states(spark, alerts_path)


def stream_sensor_state(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Latest accepted reading per sensor."""
    paths = _paths(spark, "stream_sensor_state")
    sj.start_sensor_state(topic_files(spark, data_dir), paths, now, available_now=True)
    return sj.sensor_state(spark, paths)


def stream_rejects_rate(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Accepted and rejected records per 5-minute broker-time window."""
    paths = _paths(spark, "stream_rejects_rate")
    sj.start_rejects_rate(topic_files(spark, data_dir), paths, now, available_now=True)
    return sj.rejects_rate(spark, paths)


def stream_mart_window(spark: SparkSession, data_dir: str, watermark: str = "30 minutes") -> DataFrame:
    """Streaming 15-minute means with a watermark; windows still open at the end are closed."""
    paths = _paths(spark, "stream_mart_window")
    sensors = read_table(spark, data_dir, "sensors")
    q = sj.start_mart_window(reading_files(spark, data_dir), paths, watermark, available_now=True)
    emitted = sj.closed_windows(spark, sensors, paths)
    rest = sj.close_open_windows(read_table(spark, data_dir, "sensor_data"), sensors, sj.final_watermark(q))
    return emitted.select(*rest.columns).unionByName(rest)


def sensor_outage_alerts(spark: SparkSession, data_dir: str, limit: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Silences longer than ``limit`` of every registered temperature and humidity sensor."""
    paths = _paths(spark, "sensor_outage_alerts")
    sensors = read_table(spark, data_dir, "sensors")
    so.start_outage_alerts(reading_files(spark, data_dir), sensors, paths, limit, available_now=True)
    return so.outages(spark, sensors, paths, limit)
