"""Rooms hour by hour over the days that the weather forecast covers.

A room's temperature and absolute humidity follow the outdoor air, the sun
and the time of day.  How much is a least-squares fit for each room, whose
sums Spark adds up, so that no task holds a room's history.  What the fit
missed in the room's last day carries on and fades.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from functools import reduce
from itertools import combinations_with_replacement
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hygrocast.functions.psychro import absolute_humidity
from hygrocast.functions.timecols import utc_literal
from hygrocast.jobs.common import store
from hygrocast.plans.features import room_indoor, room_pairs

ROOM = ["site_id", "room"]

#: Days before the origin that teach a room's fit, and hours whose misses carry on.
LEARN_DAYS = 30
RECENT_HOURS = 24

#: Share of a miss that is left after a day.
LEFT_AFTER_A_DAY = 0.5

#: Weight of the pull to a constant, in rows: it decides where a room has little history.
PULL = 20.0

#: Inputs of the fit, each about as large as 1; missing weather counts as usual weather.
_ANGLE = "2 * pi() * unix_seconds(CAST(timestamp AS TIMESTAMP)) / 86400"
INPUTS = {
    "one": "1D",
    "warmth": "(outdoor_temp - usual_temp) / 5",
    "moisture": "(outdoor_ah - usual_ah) / 2",
    "sun": "(solar_radiation - usual_sun) / 200",
    "day_sin": f"sin({_ANGLE})",
    "day_cos": f"cos({_ANGLE})",
    "half_day_sin": f"sin(2 * {_ANGLE})",
    "half_day_cos": f"cos(2 * {_ANGLE})",
}
_PAIRS = list(combinations_with_replacement(range(len(INPUTS)), 2))


def with_inputs(rows: DataFrame, weather: DataFrame, usual: DataFrame) -> DataFrame:
    """Add ``x``, the inputs at each row's site and ``timestamp``."""
    joined = rows.join(weather, ["site_id", "timestamp"], "left").join(usual, "site_id", "left")
    return joined.select(*rows.columns, F.array(*[F.coalesce(F.expr(v), F.lit(0.0)) for v in INPUTS.values()]).alias("x"))


def by_quantity(rows: DataFrame) -> DataFrame:
    """One row for each known ``value`` of the quantities ``temp`` and ``hum``."""
    sides = F.explode(F.array(*[F.struct(F.lit(q).alias("quantity"), F.col(q).alias("value")) for q in ("temp", "hum")]))
    return rows.withColumn("_side", sides).select(*ROOM, "timestamp", "_side.*").filter("value is not null")


def fits(rows: DataFrame) -> DataFrame:
    """``weights`` of the inputs for each room and quantity, by least squares with a slight pull to the mean."""
    def product(i: int, j: int) -> F.Column:
        return F.sum(F.col("x")[i] * F.col("x")[j])

    sums = rows.groupBy(*ROOM, "quantity").agg(
        F.array(*[product(i, j) for i, j in _PAIRS]).alias("xx"),
        F.array(*[F.sum(F.col("x")[i] * F.col("value")) for i in range(len(INPUTS))]).alias("xy"))

    def solve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size = len(INPUTS)
        pull = np.diag([1e-6] + [PULL] * (size - 1))
        for frame in frames:
            if len(frame):
                matrix = np.zeros((len(frame), size, size))
                for k, (i, j) in enumerate(_PAIRS):
                    matrix[:, i, j] = matrix[:, j, i] = frame["xx"].str[k]
                weights = np.linalg.solve(matrix + pull, np.stack(frame["xy"].to_numpy())[..., None])[..., 0]
                yield frame[[*ROOM, "quantity"]].assign(weights=list(weights))

    kind = rows.schema["site_id"].dataType.simpleString()
    return sums.mapInPandas(solve, f"site_id {kind}, room string, quantity string, weights array<double>")


def _fitted() -> F.Column:
    return reduce(add, [F.col("x")[i] * F.col("weights")[i] for i in range(len(INPUTS))])


def hourly(mart: DataFrame, sensors: DataFrame, site_weather: DataFrame, origin: dt.datetime, hours: int = 48) -> DataFrame:
    """Temperature and absolute humidity of every room, 1 to ``hours`` hours after ``origin``.

    Mart rows after ``origin`` have no part in it.  Columns: ``site_id``,
    ``room``, ``forecast_for``, ``predicted_temp``, ``predicted_hum`` and the
    sensors, ``temp_sensor`` and ``hum_sensor``.  Rooms need a known value of
    both; where weather is missing, usual weather stands in.
    """
    spark, start = mart.sparkSession, utc_literal(origin).cast("timestamp_ntz")
    known = mart.filter(F.col("bucket_15min") <= utc_literal(origin))
    pairs = store(room_pairs(known, sensors), spark, "room_pairs")
    indoor = store(room_indoor(known, pairs), spark, "room_values")
    last = indoor.groupBy(*ROOM).agg(*[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("timestamp"))).alias(c) for c in ("indoor_temp", "indoor_hum")])
    last = last.dropna().select(*ROOM, F.col("indoor_temp").alias("last_temp"), absolute_humidity("indoor_temp", "indoor_hum").alias("last_hum"))

    since = start - F.make_dt_interval(F.lit(LEARN_DAYS))
    weather = site_weather.filter((F.col("timestamp") > since) & (F.col("timestamp") <= start + F.make_dt_interval(F.lit(0), F.lit(hours)))).select(
        "site_id", "timestamp", "outdoor_temp", absolute_humidity("outdoor_temp", "outdoor_humidity").alias("outdoor_ah"), "solar_radiation")
    usual = weather.groupBy("site_id").agg(F.avg("outdoor_temp").alias("usual_temp"), F.avg("outdoor_ah").alias("usual_ah"), F.avg("solar_radiation").alias("usual_sun"))
    values = by_quantity(indoor.filter(F.col("timestamp") > since).select(
        *ROOM, "timestamp", F.col("indoor_temp").alias("temp"), absolute_humidity("indoor_temp", "indoor_hum").alias("hum")))
    told = store(with_inputs(values, weather, usual), spark, "room_inputs")
    models = store(fits(told), spark, "room_fits")

    recent = told.filter(F.col("timestamp") > start - F.make_dt_interval(F.lit(0), F.lit(RECENT_HOURS)))
    missed = recent.join(models, [*ROOM, "quantity"]).groupBy(*ROOM, "quantity").agg(F.avg(F.col("value") - _fitted()).alias("missed"))
    ahead = last.withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(hours)))).withColumn("timestamp", start + F.make_dt_interval(F.lit(0), F.col("h")))
    out = with_inputs(ahead, weather, usual)
    for quantity in ("temp", "hum"):
        own = models.join(missed, [*ROOM, "quantity"], "left").filter(F.col("quantity") == quantity).drop("quantity")
        carried = F.coalesce("missed", F.lit(0.0)) * F.pow(F.lit(LEFT_AFTER_A_DAY), F.col("h") / 24)
        out = out.join(own, ROOM, "left").withColumn(f"predicted_{quantity}", F.coalesce(_fitted() + carried, f"last_{quantity}")).drop("weights", "missed")
    return out.join(pairs, ROOM).select(*ROOM, F.col("timestamp").alias("forecast_for"), "predicted_temp",
                                        F.greatest("predicted_hum", F.lit(0.0)).alias("predicted_hum"), "temp_sensor", "hum_sensor")
