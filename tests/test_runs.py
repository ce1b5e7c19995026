"""Forecasts of many runs: each is blind to what it could not know."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from hygrocast.jobs import forecasts as fcj
from hygrocast.jobs.features import default_as_of
from hygrocast.plans import runs as rn
from hygrocast.sources.tables import read_mart


def test_runs_follow_the_local_clock():
    made = rn.daily_runs(dt.datetime(2026, 3, 31, 12))
    assert len(made) == 14 and made == sorted(made)
    # Summer time began on 29 March.
    assert dt.datetime(2026, 3, 28, 5) in made and dt.datetime(2026, 3, 30, 4) in made


def test_known_sensors_equal_a_plain_filter(spark, small_dir):
    mart = read_mart(spark, small_dir).cache()
    end = default_as_of(mart)
    times = [end, end - dt.timedelta(days=1, minutes=7), end - dt.timedelta(days=40)]
    made = {(r.run, r.site_id, r.clean_sensor_name): (r.first_bucket, r.last_bucket, r.value) for r in rn.known_sensors(mart, times).collect()}
    expected = {}
    rows = mart.select("site_id", "clean_sensor_name", "bucket_15min", "avg_value").orderBy("bucket_15min").collect()
    for run in times:
        for r in rows:
            if run - dt.timedelta(days=30) < r.bucket_15min <= run - dt.timedelta(minutes=15):
                key = (run, r.site_id, r.clean_sensor_name)
                first, _, value = expected.get(key, (r.bucket_15min, None, None))
                expected[key] = (first, r.bucket_15min, value if r.avg_value is None else r.avg_value)
    assert expected
    assert made == expected


@pytest.fixture(scope="module")
def changed(spark, small_dir, tmp_path_factory):
    """The mart with other values and sensors from a moment on, as made-up later data."""
    mart = read_mart(spark, small_dir)
    moment = default_as_of(mart) - dt.timedelta(days=1, hours=12)
    later = F.col("bucket_15min") >= F.lit(moment).cast("timestamp")
    other = mart.withColumns({"avg_value": F.when(later, F.col("avg_value") * 3).otherwise(F.col("avg_value")),
                              "clean_sensor_name": F.when(later & (F.col("site_id") % 2 == 0), F.concat(F.lit("a_"), "clean_sensor_name")).otherwise(F.col("clean_sensor_name"))})
    folder = str(tmp_path_factory.mktemp("changed"))
    other.write.parquet(f"{folder}/climate_mart.parquet")
    return folder, moment


def test_later_data_changes_no_earlier_forecast(spark, small_dir, changed, scratch):
    folder, moment = changed
    log = f"{scratch}/log"
    runs = rn.daily_runs(default_as_of(read_mart(spark, small_dir)))
    before = fcj.forecast_humidity_log(spark, small_dir, runs, log).toPandas()
    after = fcj.forecast_humidity_log(spark, folder, runs).toPandas()
    fixed = ["site_id", "created_at", "target_timestamp", "room_sensor", "hum_sensor", "predicted_temp", "predicted_hum"]
    early = [t[t["created_at"] <= moment][fixed].sort_values(fixed[:2]).reset_index(drop=True) for t in (before, after)]
    assert len(early[0]) and early[0].equals(early[1])
    assert not before[before["created_at"] > moment].equals(after[after["created_at"] > moment])

    assert not before.duplicated(["site_id", "created_at"]).any() and before["predicted_temp"].notna().all()
    known = before.dropna(subset=["actual_hum", "predicted_hum"])
    error = (known["actual_hum"] - known["predicted_hum"]).abs().mean()
    mean = known.groupby(["site_id", "hum_sensor"])["actual_hum"].transform("mean")
    assert error < (known["actual_hum"] - mean).abs().mean()
    # A rerun adds nothing to the log.
    table = fcj.KeyedLog(log, fcj.BOTH_COLUMNS, ("site_id", "created_at"), "target_timestamp")
    fcj.forecast_humidity_log(spark, small_dir, runs[-2:], log)
    assert table.read(spark).count() == len(before)


def test_step_models_equal_a_fit_of_what_each_run_knows(spark, small_dir):
    """Another run's time changes nothing, also not at the edges of what a run knows."""
    mart = read_mart(spark, small_dir)
    end = default_as_of(mart)
    times = [end, end - dt.timedelta(hours=20, minutes=5), end + dt.timedelta(days=28, hours=10), end + dt.timedelta(days=28, hours=10, minutes=-4)]
    made = {(r.run, r.site_id, r.clean_sensor_name): (r.mean, r.kept) for r in rn.step_models(mart, times).collect()}
    rows = mart.select("site_id", "clean_sensor_name", "bucket_15min", "avg_value").dropna().toPandas()
    checked = 0
    for run in times:
        known = rows[(rows["bucket_15min"] > run - rn.KNOWN) & (rows["bucket_15min"] <= run - rn.STEP)]
        for (site, name), one in known.groupby(["site_id", "clean_sensor_name"]):
            values = one.set_index("bucket_15min")["avg_value"].astype(float)
            before = values.reindex(values.index - rn.STEP).to_numpy()
            x, y = before[~np.isnan(before)], values.to_numpy()[~np.isnan(before)]
            if len(x) >= rn.LEAST_PAIRS and x.std() > 1e-6:
                mean, kept = made[run, site, name]
                assert mean == pytest.approx(y.mean()) and kept == pytest.approx(np.clip(np.polyfit(x - x.mean(), y, 1)[0], 0, 1), abs=1e-6)
                checked += 1
    assert checked > 20
