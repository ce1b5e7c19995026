"""Sensors that fall silent.

Readings of one sensor that follow each other within the limit make a span,
and a silence lies between two spans.  Streaming state keeps each sensor's
spans, so a late reading can still split a silence, however old.  A timer of
event time goes off while a sensor is silent, and the alert is written then.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from hygrocast.functions.events import sensor_key
from hygrocast.sinks.batches import BatchTable, latest
from hygrocast.streaming.jobs import StreamPaths, run_stream

WATCHED = ("temperature", "humidity")

# Stands for the whole stream: its only span reaches from the first reading of any sensor to the last.
_STREAM = ""

# Readings that come later than this are lost.  Timers are set as much earlier, so they still go off in time.
LATENESS = dt.timedelta(days=1000)

_CHANGE = "sensor_key string, firsts array<bigint>, lasts array<bigint>, silent_from bigint"


def _micros(span: dt.timedelta) -> int:
    return span // dt.timedelta(microseconds=1)


def join_spans(firsts: np.ndarray, lasts: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge spans that lie within ``limit`` of each other."""
    order = np.argsort(firsts, kind="stable")
    firsts, lasts = firsts[order], np.maximum.accumulate(lasts[order])
    apart = np.flatnonzero(firsts[1:] - lasts[:-1] > limit)
    return firsts[np.append(0, apart + 1)], lasts[np.append(apart, len(lasts) - 1)]


def reading_spans(readings: DataFrame, limit: dt.timedelta) -> DataFrame:
    """Spans of each sensor within the rows that a task reads together: ``sensor_key``, ``first`` and ``last``.

    A busy sensor thus sends a few rows, not all its readings.
    """
    apart = _micros(limit)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            if not len(rows):
                continue
            rows = rows.sort_values(["sensor_key", "at"])
            key, at = rows["sensor_key"].to_numpy(), rows["at"].to_numpy()
            cut = np.flatnonzero((key[1:] != key[:-1]) | (at[1:] - at[:-1] > apart))
            begin, end = np.append(0, cut + 1), np.append(cut, len(at) - 1)
            yield pd.DataFrame({"sensor_key": [*key[begin], _STREAM], "first": [*at[begin], at.min()], "last": [*at[end], at.max()]})

    rows = readings.select(sensor_key("sensor_id").alias("sensor_key"), F.unix_micros("time").alias("at")).filter(f"sensor_key != '{_STREAM}'")
    return rows.mapInPandas(run, "sensor_key string, first bigint, last bigint")


def _follow(limit: dt.timedelta):
    """State of one sensor: takes new spans, and tells when the sensor has been silent for too long."""
    apart, lateness = _micros(limit), _micros(LATENESS)

    def run(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        firsts, lasts = (np.array(v, dtype=np.int64) for v in state.get) if state.exists else (np.zeros(0, dtype=np.int64),) * 2
        silent = state.hasTimedOut
        if not silent:
            new = pd.concat(frames)
            firsts = np.append(firsts, new["first"].to_numpy(dtype=np.int64))
            lasts = np.append(lasts, new["last"].to_numpy(dtype=np.int64))
            # The span of the whole stream has no gaps.
            firsts, lasts = join_spans(firsts, lasts, apart if key[0] != _STREAM else np.iinfo(np.int64).max // 2)
            state.update((firsts.tolist(), lasts.tolist()))
            if key[0] != _STREAM:
                due = (int(lasts[-1]) + apart - lateness) // 1000 + 1
                silent = due <= state.getCurrentWatermarkMs()
                if not silent:
                    state.setTimeoutTimestamp(due)
        yield pd.DataFrame({"sensor_key": [key[0]], "firsts": [firsts.tolist()], "lasts": [lasts.tolist()],
                            "silent_from": pd.array([int(lasts[-1]) if silent else None], dtype="Int64")})

    return run


def span_table(path: str) -> BatchTable:
    return BatchTable(f"{path}/spans", "sensor_key string, firsts array<bigint>, lasts array<bigint>, batch_id bigint", latest("sensor_key"))


def raised_table(path: str) -> BatchTable:
    return BatchTable(f"{path}/raised", "site_id bigint, sensor_id string, room string, kind string, silent_from timestamp, batch_id bigint",
                      latest("site_id", "sensor_id", "silent_from"))


def registered(sensors: DataFrame) -> DataFrame:
    """Registry sensors that are watched, with their key."""
    return sensors.filter(F.col("kind").isin(*WATCHED)).withColumn("sensor_key", sensor_key("sensor_id"))


def start_outage_alerts(readings: DataFrame, sensors: DataFrame, paths: StreamPaths, limit: dt.timedelta = dt.timedelta(hours=1),
                        available_now: bool = False):
    """Follow the registered temperature and humidity sensors of a stream of readings.

    Each micro-batch writes the alerts that it raises, at the latest when the
    stream's time has passed the limit by a batch, and what it learned about
    silences (see ``outages``).  The limit belongs to the checkpoint.
    """
    known = registered(sensors)
    keys = known.select("sensor_key").union(sensors.sparkSession.createDataFrame([(_STREAM,)], "sensor_key string")).distinct()
    spans = reading_spans(readings, limit).join(keys, "sensor_key").withColumn("seen", F.timestamp_micros("last"))
    changes = (spans.withWatermark("seen", f"{LATENESS.days} days").groupBy("sensor_key")
               .applyInPandasWithState(_follow(limit), _CHANGE, "firsts array<bigint>, lasts array<bigint>", "update", GroupStateTimeout.EventTimeTimeout))

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            span_table(paths.output).write(batch.drop("silent_from"), batch_id)
            raised = batch.filter("silent_from is not null").join(known, "sensor_key")
            raised_table(paths.output).write(
                raised.select("site_id", "sensor_id", "room", "kind", F.timestamp_micros("silent_from").alias("silent_from")), batch_id)
        finally:
            batch.unpersist()

    return run_stream(changes.writeStream.outputMode("update").foreachBatch(emit).option("checkpointLocation", paths.checkpoint), available_now)


def alerts_raised(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Alerts as they were raised; a late reading may since have ended or moved the silence."""
    table = raised_table(paths.output)
    return table.merge(table.read(spark)).drop("batch_id")


def outages(spark: SparkSession, sensors: DataFrame, paths: StreamPaths, limit: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Every silence longer than ``limit`` of each watched sensor, as far as the stream has come.

    A sensor is watched from the stream's first reading, or its
    installation, to the last reading, or its removal.  One that never
    reports is silent all the while.  ``resumed_at`` is null where the
    silence lasts to the end.
    """
    table = span_table(paths.output)
    spans = table.merge(table.read(spark)).drop("batch_id")
    stream = spans.filter(f"sensor_key = '{_STREAM}'").select(F.col("firsts")[0].alias("begin"), F.col("lasts")[0].alias("end"))
    span = stream.first()
    if span is None:
        return spark.createDataFrame([], "site_id bigint, sensor_id string, room string, kind string, silent_from timestamp, resumed_at timestamp")
    watch = registered(sensors).withColumns({
        "begin": F.greatest(F.lit(span.begin), F.unix_micros("installed_at")), "end": F.least(F.lit(span.end), F.unix_micros("removed_at"))})
    # A span that reaches over the watch's begin or end has a reading within the limit there.
    inside = F.filter(F.arrays_zip("firsts", "lasts"), lambda s: (s["lasts"] >= F.col("begin")) & (s["firsts"] <= F.col("end")))
    seen = watch.join(spans, "sensor_key", "left").withColumn("inside", F.coalesce(inside, F.array()))
    heard = F.concat(F.array("begin"), F.transform("inside", lambda s: F.least(s["lasts"], F.col("end"))))
    again = F.transform("inside", lambda s: F.greatest(s["firsts"], F.col("begin")))
    silences = F.arrays_zip(heard.alias("heard"), F.concat(again, F.array("end")).alias("until"),
                            F.concat(again, F.array(F.lit(None).cast("bigint"))).alias("resumed"))
    each = seen.select("site_id", "sensor_id", "room", "kind", F.explode(silences).alias("s"))
    return each.filter(F.col("s.until") - F.col("s.heard") > _micros(limit)).select(
        "site_id", "sensor_id", "room", "kind", F.timestamp_micros("s.heard").alias("silent_from"), F.timestamp_micros("s.resumed").alias("resumed_at"))
