"""Jobs over the weather fetches."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hygrocast.functions.timecols import utc_literal
from hygrocast.jobs.common import store
from hygrocast.jobs import common
from hygrocast.operators import reports
from hygrocast.operators import weather as wx
from hygrocast.session import new_location
from hygrocast.sinks.batches import BatchTable, latest
from hygrocast.sinks.tables import overwrite_partitions
from hygrocast.sources.tables import read_table
from hygrocast.sources.weather_fetch import FetchFn, answers_of_runs, fetch_weather

log = logging.getLogger(__name__)


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_responses")


def weather_fetch_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality row per fetch: grid and array lengths, NaN count, validity."""
    return wx.fetch_check(responses(spark, data_dir))


def time_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """15-minute grid timestamps of every fetch, end excluded."""
    return wx.time_grid(responses(spark, data_dir))


def weather_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid fetches aligned with their grid, one row per fetch and grid point."""
    return wx.weather_rows(responses(spark, data_dir))


def weather_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged outdoor series per coordinate, stored as a table; invalid fetches are reported."""
    resp = responses(spark, data_dir)
    bad = wx.invalid_fetches(resp).select("fetch_id", "grid_len", "len_temp", "len_rh", "len_rad")
    report = store(bad, spark, "invalid_fetches")
    if n := report.count():
        log.warning("%s invalid weather fetches, listed in %s", n, report.inputFiles()[0].rsplit("/", 1)[0])
    series = wx.weather_series(resp).withColumn("date", F.to_date("timestamp"))
    path = new_location(spark, "weather_series")
    series.write.partitionBy("date").parquet(path)
    return spark.read.parquet(path).drop("date")


def weather_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct coordinates to fetch, with their sites."""
    return wx.weather_locations(read_table(spark, data_dir, "sites"))


def weather_upsert(spark: SparkSession, data_dir: str, cut: dt.datetime | None = None) -> DataFrame:
    """Merge fetches made from ``cut`` on into a stored series of the earlier fetches.

    The stored series is partitioned by date; only the dates the new
    fetches cover are rewritten.  The result equals the series over all
    fetches, and merging the same fetches again changes nothing.
    """
    resp = responses(spark, data_dir)
    if cut is None:
        lo, hi = resp.agg(*[f("fetched_at").cast("timestamp_ntz") for f in (F.min, F.max)]).first()
        cut = lo + (hi - lo) / 2 if lo is not None else dt.datetime(1970, 1, 1)
    path = new_location(spark, "weather_store")
    stored = wx.weather_series(resp.filter(F.col("fetched_at") < utc_literal(cut)))
    stored.withColumn("date", F.to_date("timestamp")).write.partitionBy("date").parquet(path)
    upsert_series(spark, path, wx.weather_series(resp.filter(F.col("fetched_at") >= utc_literal(cut))))
    return spark.read.parquet(path).drop("date")


def upsert_series(spark: SparkSession, path: str, incoming: DataFrame) -> None:
    """Replace stored rows by incoming ones per coordinate and time, touched dates only."""
    incoming = incoming.withColumn("date", F.to_date("timestamp"))
    stage = new_location(spark, "weather_stage")
    incoming.write.parquet(stage)
    incoming = spark.read.parquet(stage)
    dates = incoming.select("date").distinct()
    stored = spark.read.schema(incoming.schema).parquet(path).join(dates, "date", "left_semi")
    merged = wx.merge_series(stored.drop("date"), incoming.drop("date"))
    stage2 = new_location(spark, "weather_stage")
    merged.withColumn("date", F.to_date("timestamp")).write.parquet(stage2)
    overwrite_partitions(spark.read.parquet(stage2), path, ["date"])


def weather_refresh(spark: SparkSession, data_dir: str, fetch: FetchFn | None = None,
                    cut: dt.datetime | None = None) -> DataFrame:
    """Fetch the weather of every home's location and merge it into the stored series.

    Responses fetched before ``cut`` (3 hours before the latest one) are
    stored already.  ``fetch`` asks the weather service for one location
    (see ``fetch_weather``); without it, each location's latest response
    from ``cut`` on is the answer, as in a replay.  Every answer is stored,
    but only those that fit their time grid are merged.

    Returns per location its ``status`` (``merged``, ``invalid`` or
    ``failed``), the answer's ``fetch_id``, and the number and latest
    timestamp of its rows in the series.
    """
    place = ["latitude", "longitude"]
    resp = responses(spark, data_dir)
    if cut is None:
        latest = resp.agg(F.max("fetched_at").cast("timestamp_ntz")).first()[0]
        cut = latest - dt.timedelta(hours=3) if latest is not None else dt.datetime(1970, 1, 1)
    locations = wx.weather_locations(read_table(spark, data_dir, "sites")).select(*place)
    if fetch is None:
        later = resp.filter(F.col("fetched_at") >= utc_literal(cut))
        newest = later.groupBy(*place).agg(F.max_by("fetch_id", F.struct("fetched_at", "fetch_id")).alias("fetch_id"))
        answers = later.join(newest.join(locations, place, "left_semi").select("fetch_id"), "fetch_id", "left_semi")
    else:
        answers = fetch_weather(locations, fetch)
    answers = store(answers, spark, "weather_answers")

    path = new_location(spark, "weather_store")
    stored = wx.weather_series(resp.filter(F.col("fetched_at") < utc_literal(cut))).withColumn("date", F.to_date("timestamp"))
    stored.write.partitionBy("date").parquet(path)
    upsert_series(spark, path, wx.weather_series(answers))

    series = spark.read.schema(stored.schema).parquet(path)
    extent = series.groupBy(*place).agg(F.count("*").alias("n_rows"), F.max("timestamp").alias("last_timestamp"))
    status = F.when(wx.is_valid_fetch(), "merged").otherwise("invalid").alias("status")
    report = store(
        locations.join(answers.select(*place, "fetch_id", status), place, "left").join(extent, place, "left").select(
            *place, F.coalesce("status", F.lit("failed")).alias("status"), "fetch_id",
            F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"), "last_timestamp"),
        spark, "weather_refresh")
    for row in report.filter("status != 'merged'").groupBy("status").count().collect():
        log.warning("%s locations with %s weather, listed in %s", row["count"], row["status"], report.inputFiles()[0].rsplit("/", 1)[0])
    return report


def _replayed(place: dict, at: dt.datetime) -> int | None:
    """The id of the location's latest stored response by then."""
    known = [(r["fetched_at"], r["fetch_id"]) for r in (place["stored"] if place["stored"] is not None else [])
             if r["fetched_at"] <= int((at - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1))]
    return max(known)[1] if known else None


def weather_answer_reuse(spark: SparkSession, data_dir: str, runs: Sequence[dt.datetime] | None = None, answers_path: str | None = None,
                         ask: Callable[[dict, dt.datetime], int | None] | None = None) -> DataFrame:
    """Supply repeated runs with outdoor weather, asking about a location at most once an hour.

    ``runs`` are UTC times, by default every 15 minutes in the 6 hours up to
    the latest response.  ``ask`` (see ``answers_of_runs``) asks the weather
    service; without it the stored responses answer, as in a replay.
    Answers are remembered at ``answers_path`` for later calls.
    """
    place = ["latitude", "longitude"]
    resp = responses(spark, data_dir)
    if runs is None:
        latest_at = resp.agg(F.max("fetched_at").cast("timestamp_ntz")).first()[0]
        runs = [latest_at - k * dt.timedelta(minutes=15) for k in range(25)] if latest_at is not None else []
    table = BatchTable(answers_path or new_location(spark, "weather_answers"),
                       "latitude double, longitude double, received_at timestamp, fetch_id bigint, batch_id bigint", latest(*place))
    locations = wx.weather_locations(read_table(spark, data_dir, "sites")).select(*place)
    locations = locations.join(table.merge(table.read(spark)).drop("batch_id"), place, "left")
    retries = 5
    if ask is None:
        # A replay that has no answer now has none a moment later.
        ask, retries = _replayed, 0
        stored = resp.groupBy(*place).agg(F.collect_list(F.struct(F.unix_micros("fetched_at").alias("fetched_at"), "fetch_id")).alias("stored"))
        locations = locations.join(stored, place, "left")
    out = store(answers_of_runs(locations, runs, ask, retries=retries), spark, "weather_sources")
    asked = out.filter("source = 'asked'").groupBy(*place).agg(F.max("run_time").alias("received_at"), F.max_by("fetch_id", "run_time").alias("fetch_id"))
    table.write(asked, table.last(spark) + 1)
    return out


def forecast_weather_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past weather forecast error against later observations, by lead hour."""
    return wx.forecast_weather_error(responses(spark, data_dir))


def weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each site's mart buckets with same-time outdoor weather."""
    sw = wx.site_weather(common.sites(spark, data_dir), common.outdoor_series(spark, data_dir))
    return reports.weather_coverage(common.mart(spark, data_dir), sw)
