"""Openings and as-of values on small made-up readings."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hygrocast.operators import openings, series

T0 = dt.datetime(2026, 3, 1, 23, 30)


def minute(t):
    return None if t is None else int((t - T0).total_seconds() // 60)


@pytest.fixture(scope="module")
def sensors(spark):
    rows = [("W", "contact", "bad"), ("w2", "contact", None), ("t", "temperature", "bad"), ("h", "humidity", "bad"), ("x", "contact", "keller")]
    return spark.createDataFrame([(i, 1, r, i, k) for i, k, r in rows], "sensor_id string, site_id long, room string, clean_sensor_name string, kind string")


def readings(spark, rows):
    return spark.createDataFrame([(T0 + dt.timedelta(minutes=m), s, v) for m, s, v in rows], "time timestamp, sensor_id string, metric string")


def test_openings_begin_and_end_once(spark, sensors):
    rows = [(0, "w", "off"), (10, " W ", "ON "), (12, "w", '{"contact":false}'), (40, "w", '{"contact":true}'), (41, "w", "off"),
            (50, "w", "on"), (60, "w", "off"), (60, "w", "on"), (70, "w", "off"), (70, "w", "off"), (80, "w", "on"), (81, "w", '{"contact":null}'),
            (5, "w2", "on"), (6, "w2", "off"), (5, "x", "on"), (9, "x", "open"), (2000, "x", "off")]
    made = openings.openings(openings.contact_states(readings(spark, rows), sensors)).collect()
    assert sorted((r.sensor_id, minute(r.opened_at), minute(r.closed_at)) for r in made) == [("W", 10, 40), ("W", 50, 60), ("W", 60, 70), ("x", 5, 2000)]


def test_air_is_the_last_known(spark, sensors):
    """Values of days before count, those out of range and later ones do not, and repeats change nothing."""
    rows = [(-3000, "t", "20"), (-2000, "h", '{"value":50}'), (5, "t", "85"), (10, "w", "on"), (20, "h", "40"), (20, "h", "40"), (20, "h", "30"), (20, "w", "off"), (21, "h", "99"),
            (5, "x", "on"), (9, "x", "off")]
    made = {r.sensor_id: r for r in openings.ventilation_effect(readings(spark, rows), sensors).collect()}
    assert made["W"].ah_before == pytest.approx(8.65, abs=0.05)
    assert made["W"].ah_after == pytest.approx(made["W"].ah_before * 35 / 50)
    assert made["W"].ah_change == pytest.approx(made["W"].ah_after - made["W"].ah_before)
    assert made["x"].ah_before is None and made["x"].ah_change is None


def test_last_known_splits_a_busy_key(spark):
    """One key's rows are dealt by day, and values still carry over."""
    facts = spark.range(0, 5000, 7).select(F.lit(1).alias("k"), F.timestamp_seconds(F.col("id") * 600).alias("t"), F.when(F.col("id") % 2 == 0, F.col("id")).alias("v"))
    asked = spark.range(0, 5000, 11).select(F.lit(1).alias("k"), F.timestamp_seconds(F.col("id") * 600).alias("t"))
    made = series.last_known(asked, facts, ["k"], "t", ["v"])
    assert {int(r.t.timestamp() if r.t.tzinfo else (r.t - dt.datetime(1970, 1, 1)).total_seconds()) // 600: r.v for r in made.collect()} == {i: i // 14 * 14 for i in range(0, 5000, 11)}
    plan = made._jdf.queryExecution().executedPlan().toString()
    assert "_seg" in plan
