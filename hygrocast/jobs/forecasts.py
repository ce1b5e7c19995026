"""Jobs over the forecast log."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hygrocast.functions.psychro import absolute_humidity
from hygrocast.functions.timecols import utc_literal
from hygrocast.jobs import common
from hygrocast.jobs import models as mj
from hygrocast.jobs.features import default_as_of
from hygrocast.operators import forecasts as fc
from hygrocast.operators.weather import site_weather
from hygrocast.plans import outlook
from hygrocast.plans.features import room_indoor
from hygrocast.plans.models import regression_metrics
from hygrocast.plans.runs import KNOWN, STEP, daily_runs, forecasts, within
from hygrocast.session import new_location
from hygrocast.sinks.batches import KeyedLog
from hygrocast.sources.tables import read_table

log = logging.getLogger(__name__)


def forecast_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_log")


def forecast_log_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """One forecast per site, sensor and target time."""
    return fc.clean_log(forecast_log(spark, data_dir))


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realised accuracy of logged forecasts per site and overall."""
    return fc.accuracy(fc.forecast_pairs(forecast_log(spark, data_dir), common.mart(spark, data_dir)))


def forecast_bias_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean forecast error by UTC hour of the target time."""
    return fc.bias_by_hour(fc.forecast_pairs(forecast_log(spark, data_dir), common.mart(spark, data_dir)))


def forecast_append_idempotent(spark: SparkSession, data_dir: str, cut: dt.datetime | None = None) -> DataFrame:
    """Store the log up to ``cut``, then append later (and re-offered) forecasts without duplicates.

    Candidates are the rows created from one day before ``cut``; for each
    key not yet stored, the latest candidate is appended.  The append runs
    twice to show that a retried write adds nothing.
    """
    logged = forecast_log(spark, data_dir)
    if cut is None:
        lo, hi = logged.agg(F.min("created_at"), F.max("created_at")).first()
        cut = lo + (hi - lo) / 2 if lo is not None else dt.datetime(1970, 1, 1)
    stored = logged.filter(F.col("created_at") < utc_literal(cut).cast("timestamp_ntz"))
    table = mj.forecast_log(new_location(spark, "forecast_log"))
    table.start(stored)
    offered = logged.filter(F.col("created_at") >= (utc_literal(cut).cast("timestamp_ntz") - F.expr("INTERVAL 1 DAY")))
    candidates = fc.latest_per_key(offered).select(*logged.columns)
    for _ in range(2):
        table.append(candidates)
    return table.read(spark).select(*logged.columns)


#: Columns of the log of forecasts of both sensors.
BOTH_COLUMNS = mj.FORECAST_COLUMNS + ", hum_sensor string"


def forecast_humidity_log(spark: SparkSession, data_dir: str, runs: Sequence[dt.datetime] | None = None, log_path: str | None = None) -> DataFrame:
    """The twice-daily forecast with humidity beside temperature, and what was later measured.

    ``runs`` are UTC times, by default every 06:00 and 18:00 in Berlin in
    the 7 days before the mart ends.  The log at ``log_path`` keeps one row
    for each site and run, so a rerun adds nothing.  Humidity accuracy per
    site is stored as a table of its own.
    """
    mart = common.mart(spark, data_dir)
    runs = list(daily_runs(default_as_of(mart)) if runs is None else runs)
    if mart.isEmpty():
        raise ValueError("the climate mart is empty")
    if not runs:
        raise ValueError("no run times")
    made = common.store(forecasts(mart, runs), spark, "both_forecasts")
    KeyedLog(log_path or new_location(spark, "forecast_log"), BOTH_COLUMNS, ("site_id", "created_at"), "target_timestamp").append(made)
    measured = mart.filter(within(min(runs) - KNOWN, max(runs) + 2 * STEP)).select(
        "site_id", F.col("clean_sensor_name").alias("hum_sensor"), F.col("bucket_15min").cast("timestamp_ntz").alias("target_timestamp"),
        F.col("avg_value").alias("actual_hum"))
    out = common.store(made.join(measured, ["site_id", "hum_sensor", "target_timestamp"], "left").select(
        "site_id", "created_at", "target_timestamp", "room_sensor", "hum_sensor", "predicted_temp", "predicted_hum", "actual_hum"), spark, "humidity_forecasts")
    pairs = out.dropna(subset=["predicted_hum", "actual_hum"]).withColumnsRenamed({"actual_hum": "label", "predicted_hum": "prediction"})
    accuracy = common.store(regression_metrics(pairs), spark, "humidity_accuracy")
    log.info("humidity forecasts: %s", accuracy.filter("site_id is null").first())
    return out


def room_outlook(spark: SparkSession, data_dir: str, origin: dt.datetime | None = None) -> DataFrame:
    """Every room's temperature and humidity for the 48 hours after ``origin``, beside what was later measured.

    ``origin`` is a UTC time, by default 48 hours before the mart's last bucket.
    """
    mart = common.mart(spark, data_dir)
    if origin is None:
        latest = mart.agg(F.max("bucket_15min")).first()[0]
        if latest is None:
            raise ValueError("the climate mart is empty")
        origin = latest - dt.timedelta(hours=48)
    weather = site_weather(common.sites(spark, data_dir), common.outdoor_series(spark, data_dir))
    made = common.store(outlook.hourly(mart, read_table(spark, data_dir, "sensors"), weather, origin), spark, "room_outlook")
    later = mart.filter(F.col("bucket_15min") > utc_literal(origin))
    measured = room_indoor(later, made.select("site_id", "room", "temp_sensor", "hum_sensor").distinct()).select(
        "site_id", "room", F.col("timestamp").alias("forecast_for"), F.col("indoor_temp").alias("actual_temp"),
        absolute_humidity("indoor_temp", "indoor_hum").alias("actual_hum"))
    return made.drop("temp_sensor", "hum_sensor").join(measured, ["site_id", "room", "forecast_for"], "left")
