"""The outlook of rooms over the days that the weather forecast covers."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from hygrocast.jobs import common
from hygrocast.jobs import forecasts as fcj
from hygrocast.operators.weather import site_weather
from hygrocast.plans import outlook
from hygrocast.plans.features import room_indoor, room_pairs
from hygrocast.sources.tables import read_table

KEY = ["site_id", "room", "forecast_for"]


@pytest.fixture(scope="module")
def given(spark, small_dir):
    mart = common.mart(spark, small_dir)
    weather = site_weather(common.sites(spark, small_dir), common.outdoor_series(spark, small_dir))
    origin = mart.agg(F.max("bucket_15min")).first()[0] - dt.timedelta(hours=48)
    return mart, read_table(spark, small_dir, "sensors"), weather, origin


def test_outlook_beats_the_last_value(spark, small_dir, given):
    mart, sensors, _, origin = given
    made = fcj.room_outlook(spark, small_dir).toPandas()
    assert len(made) and not made.duplicated(KEY).any() and (made.groupby(["site_id", "room"]).size() == 48).all()
    assert np.isfinite(made[["predicted_temp", "predicted_hum"]].to_numpy(dtype=float)).all()
    known = mart.filter(F.col("bucket_15min") <= F.lit(origin))
    last = (room_indoor(known, room_pairs(known, sensors)).dropna(subset=["indoor_temp"]).groupBy("site_id", "room")
            .agg(F.max_by("indoor_temp", "timestamp").alias("last")).toPandas())
    both = made.merge(last, on=["site_id", "room"]).dropna(subset=["actual_temp"])
    assert (both["predicted_temp"] - both["actual_temp"]).abs().mean() < (both["last"] - both["actual_temp"]).abs().mean()


def test_later_values_have_no_part(given):
    mart, sensors, weather, origin = given
    later = F.col("bucket_15min") > F.lit(origin)
    other = mart.withColumn("avg_value", F.when(later, F.col("avg_value") * 3).otherwise(F.col("avg_value")))
    a, b = (outlook.hourly(m, sensors, weather, origin, 6).toPandas().sort_values(KEY).reset_index(drop=True) for m in (mart, other))
    for column in ("predicted_temp", "predicted_hum"):
        assert len(a) and np.allclose(a[column], b[column], rtol=1e-9)


def test_fits_equal_least_squares_and_weather_may_be_missing(given, monkeypatch):
    mart, sensors, weather, origin = given
    made = outlook.hourly(mart, sensors, weather.limit(0), origin, 3).toPandas()
    assert len(made) and np.isfinite(made[["predicted_temp", "predicted_hum"]].to_numpy(dtype=float)).all()

    monkeypatch.setattr(outlook, "PULL", 0.0)
    rng = np.random.default_rng(5)
    x = rng.normal(size=(40, len(outlook.INPUTS)))
    x[:, 0] = 1
    y = x @ np.arange(1.0, len(outlook.INPUTS) + 1) + rng.normal(size=40)
    rows = mart.sparkSession.createDataFrame([(1, "bath", "temp", list(map(float, a)), float(b)) for a, b in zip(x, y, strict=True)],
                                             "site_id bigint, room string, quantity string, x array<double>, value double")
    (fit,) = outlook.fits(rows).collect()
    assert fit["weights"] == pytest.approx(np.linalg.lstsq(x, y, rcond=None)[0], abs=1e-5)
