"""Jobs over the sensor topic and the landed readings."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hygrocast.functions.timecols import utc_literal
from hygrocast.jobs import common
from hygrocast.operators import ingest, reports, staging
from hygrocast.session import new_location
from hygrocast.sinks.tables import overwrite_partitions
from hygrocast.sources.tables import SENSOR_DATA, read_table


def topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_sensor_events")


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_data")


def registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensors")


def event_time_fallback(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Event time of every JSON-object record: ingest time in UTC, else ``now``."""
    return ingest.event_times(topic(spark, data_dir), now)


def sensor_id_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor id of every JSON-object record: nested id first, else top-level id."""
    return ingest.sensor_ids(topic(spark, data_dir))


def metric_unwrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload text of every JSON-object record: inner metrics, else outer metrics."""
    return ingest.metrics(topic(spark, data_dir))


def ingest_rejects(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Topic records that cannot be landed, with the first reason that applies."""
    return ingest.rejected(ingest.parse_records(topic(spark, data_dir), now))


def batch_ingest(spark: SparkSession, data_dir: str, now=None, landed_path: str | None = None,
                 quarantine_path: str | None = None) -> DataFrame:
    """Backfill: land every topic record in one batch, rejects to a quarantine table.

    Landed rows are written partitioned by date with dynamic partition
    overwrite, and so are rejects by reason: a rerun over the same input
    replaces the same partitions and adds nothing.  Returns the landed rows read back.
    """
    now = now if now is not None else dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    landed_path = landed_path or new_location(spark, "landed_readings")
    quarantine_path = quarantine_path or new_location(spark, "ingest_quarantine")
    parsed = ingest.parse_records(topic(spark, data_dir), now)
    overwrite_partitions(ingest.with_date(ingest.accepted(parsed)), landed_path, ["date"])
    overwrite_partitions(ingest.rejected(parsed), quarantine_path, ["reason"])
    return spark.read.schema(SENSOR_DATA).parquet(landed_path).select(*ingest.LANDED_COLS)


def dedupe_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records with broker redeliveries removed."""
    return ingest.dedupe_records(topic(spark, data_dir))


def dedupe_sensor_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct landed readings with their copy counts."""
    return ingest.dedupe_readings(readings(spark, data_dir))


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broker delay distribution of records per broker hour."""
    return ingest.delivery_delays(topic(spark, data_dir))


def stage_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed readings as numeric values with site and clean sensor name."""
    return staging.stage_readings(readings(spark, data_dir), registry(spark, data_dir))


def bucket_mean_15min(spark: SparkSession, data_dir: str) -> DataFrame:
    """15-minute means per site and sensor name, in one pass over all readings."""
    return staging.reading_means(readings(spark, data_dir), registry(spark, data_dir))


def mart_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge freshly computed means into a stored copy of the mart.

    The stored mart is written (partitioned by date) to a fresh folder;
    only the dates that receive new means are rewritten, with dynamic
    partition overwrite.  Returns the stored table after the upsert.
    """
    path = new_location(spark, "climate_mart")
    stored = common.mart(spark, data_dir).select(*staging.MART_KEY, F.col("avg_value").cast("double"))
    stored.withColumn("date", F.to_date("bucket_15min")).write.partitionBy("date").parquet(path)
    fresh = bucket_mean_15min(spark, data_dir)
    upsert_mart(spark, path, fresh)
    return spark.read.parquet(path).select(*staging.MART_KEY, "avg_value")


def upsert_mart(spark: SparkSession, path: str, fresh: DataFrame) -> None:
    """Replace the touched dates of the stored mart at ``path`` by merged rows.

    The merged dates are staged in a fresh folder first: a table cannot
    be overwritten while the same job still reads it.
    """
    fresh = fresh.withColumn("date", F.to_date("bucket_15min")).cache()
    try:
        dates = fresh.select("date").distinct()
        stored = spark.read.parquet(path).join(dates, "date", "left_semi")
        merged = staging.merge_into_mart(stored.drop("date"), fresh.drop("date"))
        stage = new_location(spark, "climate_mart_stage")
        merged.withColumn("date", F.to_date("bucket_15min")).write.partitionBy("date").parquet(stage)
        overwrite_partitions(spark.read.parquet(stage), path, ["date"])
    finally:
        fresh.unpersist()


def mart_refresh(spark: SparkSession, data_dir: str, cut: dt.datetime | None = None) -> DataFrame:
    """Refresh a stored mart from landed readings, recomputing only touched days.

    The stored mart first holds the means of readings before ``cut`` (an
    earlier refresh).  Readings at or after ``cut`` then arrive; every day
    they touch is recomputed from all landed readings of that day and
    overwritten in place.  The result equals a full recompute.
    """
    rd = readings(spark, data_dir)
    reg = registry(spark, data_dir)
    if cut is None:
        lo, hi = rd.agg(*[f("time").cast("timestamp_ntz") for f in (F.min, F.max)]).first()
        cut = lo + (hi - lo) / 2
    path = new_location(spark, "mart_refresh")
    first = staging.reading_means(rd.filter(F.col("time") < utc_literal(cut)), reg)
    first.withColumn("date", F.to_date("bucket_15min")).write.partitionBy("date").parquet(path)
    refresh_days(spark, path, rd.filter(F.col("time") >= utc_literal(cut)), rd, reg)
    return spark.read.parquet(path).select(*staging.MART_KEY, "avg_value")


def refresh_days(spark: SparkSession, path: str, new_rows: DataFrame, all_rows: DataFrame,
                 sensors: DataFrame) -> None:
    """Recompute the days touched by ``new_rows`` from ``all_rows`` and overwrite them.

    A reading belongs to the UTC day of its 15-minute bucket, so a late
    row updates exactly the old day it falls in.
    """
    days = sorted(r["date"] for r in new_rows.select(F.to_date("time").alias("date")).distinct().collect() if r["date"])
    # Few days are touched; as ranges of time they reach the scan.
    midnight = [dt.datetime(d.year, d.month, d.day) for d in days]
    spans = [(F.col("time") >= utc_literal(m)) & (F.col("time") < utc_literal(m + dt.timedelta(days=1))) for m in midnight]
    touched = all_rows.filter(reduce(or_, spans, F.lit(False)))
    means = staging.reading_means(touched, sensors)
    overwrite_partitions(means.withColumn("date", F.to_date("bucket_15min")), path, ["date"])


def sensor_last_seen(spark: SparkSession, data_dir: str, as_of=None, stale_after_hours: float = 6.0) -> DataFrame:
    """Per registered sensor: readings, last time and staleness."""
    rd = readings(spark, data_dir)
    if as_of is None:
        as_of = rd.agg(F.max("time").cast("timestamp_ntz")).first()[0]
    return reports.last_seen(rd, registry(spark, data_dir), as_of, stale_after_hours)


def unknown_sensor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting sensor ids missing from the registry."""
    return reports.unknown_sensors(readings(spark, data_dir), registry(spark, data_dir))


def payload_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload shapes per site and sensor name."""
    return reports.payload_profile_from_readings(readings(spark, data_dir), registry(spark, data_dir))


def implausible_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature and humidity readings outside physical ranges."""
    return reports.implausible_from_readings(readings(spark, data_dir), registry(spark, data_dir))


def reporting_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How regularly each sensor reports; the intervals are stored, as they are read several times."""
    return reports.interval_statistics(common.store(reports.reading_intervals(readings(spark, data_dir)), spark, "reading_intervals"))


def top_chatty_sensors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest sensors per day."""
    return reports.top_sensors_per_day(readings(spark, data_dir), k)


def approx_heavy_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest topic keys per day."""
    return reports.heavy_keys_per_day(topic(spark, data_dir))


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of staged values per sensor."""
    return reports.quantiles_from_readings(readings(spark, data_dir), registry(spark, data_dir))


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct reporting sensors per day."""
    return reports.active_sensors_per_day(readings(spark, data_dir))
