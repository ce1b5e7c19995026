"""Window openings and what the air was like before and after them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hygrocast.functions import events as ev
from hygrocast.functions.psychro import absolute_humidity
from hygrocast.operators import series
from hygrocast.operators.reports import HUMIDITY_RANGE, TEMPERATURE_RANGE
from hygrocast.operators.staging import registry_by_key

ROOM = ["site_id", "room"]


def _registered(readings: DataFrame, sensors: DataFrame, *kinds: str) -> DataFrame:
    """Readings of registry sensors of these kinds that have a room, under their registered id."""
    known = registry_by_key(sensors).filter(F.col("reg_kind").isin(*kinds) & F.col("reg_room").isNotNull())
    named = [F.col(f"reg_{c}").alias(c) for c in ("site_id", "room", "sensor_id", "kind")]
    return readings.withColumn("_key", ev.sensor_key("sensor_id")).drop("sensor_id").join(known, "_key").select(
        *named, *[c for c in readings.columns if c != "sensor_id"])


def contact_states(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """``open`` or not, for every reading of a contact sensor that tells it."""
    text = F.lower(F.trim("metric"))
    contact = F.to_json(ev.field(ev.parse_object("metric"), "$.contact"))
    is_open = (F.when((text == "on") | (contact == "false"), True).when((text == "off") | (contact == "true"), False))
    told = readings.select("time", "sensor_id", is_open.alias("open"))
    return _registered(told, sensors, "contact").filter("open is not null").drop("kind")


def openings(states: DataFrame) -> DataFrame:
    """From the first open reading to the next closed one: ``site_id``, ``room``, ``sensor_id``, ``opened_at``, ``closed_at``.

    A sensor that reads both at one time was closed first.  One that is
    still open has no row yet.
    """
    key = ["sensor_id"]
    moments = states.groupBy(*ROOM, *key, "time").agg(F.max("open").alias("open"), F.min("open").alias("only_open"))
    seen = series.add_previous(moments, key, "time", ["open"])
    was_open = F.coalesce("prev_open", F.lit(False))
    turns = seen.select(*ROOM, *key, "time", (was_open & ~F.col("only_open")).alias("closes"),
                        (F.col("open") & ~(was_open & F.col("only_open"))).alias("opens")).filter("closes or opens")
    paired = series.add_previous(turns, key, "time", ["time"])
    return paired.filter("closes").select(*ROOM, *key, F.col("prev_time").alias("opened_at"), F.col("time").alias("closed_at"))


def room_air(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Temperature ``t`` and humidity ``h`` of each room at every time that one was read, out-of-range values left out."""
    value, kind = F.col("value"), F.col("kind")
    read = _registered(readings.select("time", "sensor_id", ev.reading_value("metric").alias("value")), sensors, "temperature", "humidity")
    fine = F.when(kind == "temperature", value.between(*TEMPERATURE_RANGE)).otherwise(value.between(*HUMIDITY_RANGE))
    distinct = read.filter(fine).select(*ROOM, "kind", "time", "value").distinct()
    return distinct.groupBy(*ROOM, "time").agg(F.avg(F.when(kind == "temperature", value)).alias("t"), F.avg(F.when(kind == "humidity", value)).alias("h"))


def ventilation_effect(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Every opening with the room's absolute humidity before and after it, and the change.

    Each is taken from the last values read at or before that time, however
    old.  Rooms are worked on in days, so a busy home spreads over tasks.
    """
    opened = openings(contact_states(readings, sensors))
    asked = opened.select(*ROOM, F.explode(F.array("opened_at", "closed_at")).alias("time")).distinct()
    air = room_air(readings, sensors).join(opened.select(*ROOM).distinct(), ROOM, "left_semi")
    last = series.last_known(asked, air, ROOM, "time", ["t", "h"]).select(*ROOM, "time", absolute_humidity("t", "h").alias("ah"))
    for moment in ("before", "after"):
        at = "opened_at" if moment == "before" else "closed_at"
        opened = opened.join(last.withColumnsRenamed({"time": at, "ah": f"ah_{moment}"}), [*ROOM, at])
    return opened.select(*ROOM, "sensor_id", "opened_at", "closed_at", "ah_before", "ah_after", (F.col("ah_after") - F.col("ah_before")).alias("ah_change"))
