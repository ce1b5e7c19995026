"""Forecasts of many run times from one pass over the mart.

A run knows the buckets that ended by its time and began less than 30 days
before.  The times at which buckets enter and leave the runs' knowledge cut
the mart into segments.  Each sensor is summed up per segment, and a run puts
together those that it knows, so no mart row is copied for each run.

Every run has its own model of every sensor: from step to step, a value keeps
a share of its distance from the mean.  Mean and share follow from sums over
pairs of buckets, which add up over segments like all else.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import add
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hygrocast.functions.timecols import utc_literal
from hygrocast.jobs.common import store
from hygrocast.operators import series
from hygrocast.operators.sensors import NAME, pick_by_keyword

STEP = dt.timedelta(minutes=15)
KNOWN = dt.timedelta(days=30)

# Fewer pairs of buckets say little of a sensor; its last value is repeated instead.
LEAST_PAIRS = 8


def daily_runs(end: dt.datetime, days: int = 7, hours: Sequence[int] = (6, 18), zone: str = "Europe/Berlin") -> list[dt.datetime]:
    """UTC times of the runs at these local hours in the ``days`` before ``end``."""
    first = (end - dt.timedelta(days=days + 1)).date()
    local = [dt.datetime.combine(first + dt.timedelta(days=d), dt.time(h), ZoneInfo(zone)) for d in range(days + 3) for h in hours]
    utc = [t.astimezone(dt.timezone.utc).replace(tzinfo=None) for t in local]
    return [t for t in utc if end - dt.timedelta(days=days) <= t < end]


def within(after: dt.datetime, until: dt.datetime) -> F.Column:
    """Buckets that begin after one moment and end by another."""
    return (F.col("bucket_15min") > utc_literal(after)) & (F.col("bucket_15min") <= utc_literal(until - STEP))


def _edges(runs: Sequence[dt.datetime]) -> list[dt.datetime]:
    return sorted({r - KNOWN for r in runs} | {r - STEP for r in runs})


def _segment(bucket: str, runs: Sequence[dt.datetime]) -> F.Column:
    return reduce(add, [(F.col(bucket) > utc_literal(e)).cast("int") for e in _edges(runs)])


def _known_segments(spark: SparkSession, runs: Sequence[dt.datetime]) -> DataFrame:
    """Segments ``first`` to ``last`` that each ``run`` knows: one row for each run."""
    edges = _edges(runs)
    rows = [(r, edges.index(r - KNOWN) + 1, edges.index(r - STEP)) for r in runs]
    return F.broadcast(spark.createDataFrame(rows, "run timestamp_ntz, first int, last int"))


def known_sensors(mart: DataFrame, runs: Sequence[dt.datetime]) -> DataFrame:
    """What each run knows of every sensor of a site.

    Columns: ``run``, ``site_id``, ``clean_sensor_name``, ``first_bucket``,
    ``last_bucket``, and the last ``value`` that is not null with its bucket
    ``at``.
    """
    told = F.when(F.col("avg_value").isNotNull(), F.col("bucket_15min"))
    parts = (mart.filter(within(min(runs) - KNOWN, max(runs))).groupBy("site_id", NAME, _segment("bucket_15min", runs).alias("segment"))
             .agg(F.min("bucket_15min").alias("first_bucket"), F.max("bucket_15min").alias("last_bucket"),
                  F.max(told).alias("at"), F.max_by("avg_value", told).alias("value")))
    knows = _known_segments(mart.sparkSession, runs)
    return parts.join(knows, F.col("segment").between(F.col("first"), F.col("last"))).groupBy("run", "site_id", NAME).agg(
        F.min("first_bucket").alias("first_bucket"), F.max("last_bucket").alias("last_bucket"),
        F.max_by("value", "at").alias("value"), F.max("at").alias("at"))


def step_models(mart: DataFrame, runs: Sequence[dt.datetime]) -> DataFrame:
    """Each run's model of every sensor: its ``mean``, and the share ``kept`` of the distance from it after a step.

    Learned from pairs of adjacent buckets that the run knows both.
    """
    values = mart.filter(within(min(runs) - KNOWN, max(runs)) & F.col("avg_value").isNotNull()).select("site_id", NAME, "bucket_15min", "avg_value")
    pairs = series.add_previous(values, ["site_id", NAME], "bucket_15min", ["avg_value", "bucket_15min"]).filter(
        F.col("bucket_15min") - F.col("prev_bucket_15min") == F.expr("INTERVAL 15 MINUTES"))
    x, y = F.col("prev_avg_value"), F.col("avg_value")
    sums = {"n": F.lit(1), "x": x, "y": y, "xy": x * y, "xx": x * x}
    parts = pairs.groupBy("site_id", NAME, _segment("prev_bucket_15min", runs).alias("since"), _segment("bucket_15min", runs).alias("segment")).agg(
        *[F.sum(v).alias(k) for k, v in sums.items()])
    knows = _known_segments(mart.sparkSession, runs)
    known = parts.join(knows, (F.col("since") >= F.col("first")) & (F.col("segment") <= F.col("last"))).groupBy("run", "site_id", NAME).agg(
        *[F.sum(k).alias(k) for k in sums])
    kept = F.try_divide(F.expr("n * xy - x * y"), F.expr("n * xx - x * x"))
    return known.filter(F.col("n") >= LEAST_PAIRS).select("run", "site_id", NAME, (F.col("y") / F.col("n")).alias("mean"),
                                                          F.greatest(F.lit(0.0), F.least(F.lit(1.0), kept)).alias("kept"))


def forecasts(mart: DataFrame, runs: Sequence[dt.datetime], temp_key: str = "temp", hum_key: str = "feuchtigkeit") -> DataFrame:
    """One row per run and site whose temperature is known, with next-step forecasts of both sensors.

    Columns: ``site_id``, ``created_at``, ``target_timestamp``,
    ``room_sensor``, ``hum_sensor``, ``predicted_temp``, ``predicted_hum``.
    Nothing that a run does not know has a part in its rows.
    """
    key = ["run", "site_id"]
    known = store(known_sensors(mart, runs), mart.sparkSession, "known_sensors")
    named = F.lower(NAME)
    models = step_models(mart.filter(named.contains(temp_key.lower()) | named.contains(hum_key.lower())), runs)
    out = known.groupBy(*key).agg((F.max("last_bucket") + F.expr("INTERVAL 15 MINUTES")).alias("target"))
    for keyword, sensor, forecast in ((temp_key, "room_sensor", "predicted_temp"), (hum_key, "hum_sensor", "predicted_hum")):
        chosen = pick_by_keyword(known, keyword, sensor, key).withColumn(NAME, F.col(sensor))
        last = chosen.join(known.select(*key, NAME, "value", "at"), [*key, NAME]).join(models, [*key, NAME], "left").drop(NAME)
        steps = (F.unix_seconds("target") - F.unix_seconds("at")) / STEP.total_seconds()
        ahead = F.coalesce(F.col("mean") + F.pow("kept", steps) * (F.col("value") - F.col("mean")), F.col("value"))
        out = out.join(last, key, "left").withColumn(forecast, F.round(ahead, 2)).drop("value", "at", "mean", "kept")
    return out.filter("predicted_temp is not null").select(
        "site_id", F.col("run").alias("created_at"), F.col("target").cast("timestamp_ntz").alias("target_timestamp"),
        "room_sensor", "hum_sensor", "predicted_temp", "predicted_hum")
