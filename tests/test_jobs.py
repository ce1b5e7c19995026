import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from hygrocast.functions.events import sensor_key
from hygrocast.jobs import features as fj
from hygrocast.jobs import forecasts as fcj
from hygrocast.jobs import ingest as ij
from hygrocast.jobs import models as mj
from hygrocast.jobs import weather as wj
from hygrocast.operators import sensors
from hygrocast.plans import features as fx
from hygrocast.sources.tables import read_table

T = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
MART = "site_id long, bucket_15min timestamp, clean_sensor_name string, avg_value double"


def test_mart_refresh_equals_full_recompute(spark, small_dir):
    refreshed = ij.mart_refresh(spark, small_dir)
    full = ij.bucket_mean_15min(spark, small_dir)
    a = sorted(tuple(r) for r in refreshed.collect())
    b = sorted(tuple(r) for r in full.collect())
    assert len(a) == len(b)
    assert all(x[:3] == y[:3] and abs(x[3] - y[3]) < 1e-9 for x, y in zip(a, b))


def test_mart_merge_keeps_untouched_rows(spark, small_dir):
    merged = ij.mart_merge(spark, small_dir)
    stored = read_table(spark, small_dir, "climate_mart")
    fresh = ij.bucket_mean_15min(spark, small_dir)
    key = ["site_id", "bucket_15min", "clean_sensor_name"]
    expect = stored.select(*key).union(fresh.select(*key)).distinct().count()
    assert merged.count() == expect
    assert merged.join(fresh, key).filter(merged.avg_value != fresh.avg_value).count() == 0


def test_forecast_append_is_idempotent(spark, small_dir):
    out = fcj.forecast_append_idempotent(spark, small_dir)
    log = read_table(spark, small_dir, "forecast_log")
    key = ["site_id", "room_sensor", "target_timestamp"]
    assert out.select(*key).distinct().count() == log.select(*key).distinct().count()
    assert out.count() >= out.select(*key).distinct().count()


def test_sensor_choice_by_first_bucket_then_name(spark):
    rows = [(1, T, "z_Temperatur", 1.0), (1, T + dt.timedelta(minutes=15), "a_temperatur", 1.0),
            (1, T, "b_luftfeuchtigkeit", 1.0), (1, T, "a_luftfeuchtigkeit", 1.0),
            (2, T, "x_temperatur", 1.0)]
    mart = spark.createDataFrame(rows, MART)
    sel = {r.site_id: r for r in sensors.select_sensors(mart).collect()}
    assert list(sel) == [1]
    assert (sel[1].temp_sensor, sel[1].hum_sensor) == ("z_Temperatur", "a_luftfeuchtigkeit")
    assert [r.site_id for r in sensors.selection_report(mart, sensors.select_sensors(mart)).collect()] == [2]


def test_pivot_rejects_duplicate_cells(spark):
    rows = [(1, T, "a", 1.0), (1, T, "a", 2.0)]
    with pytest.raises(Exception):
        sensors.pivot_sensors(spark.createDataFrame(rows, MART)).collect()


def test_trailing_window_excludes_its_lower_bound(spark):
    as_of = dt.datetime(2024, 2, 15)
    rows = [(1, as_of - dt.timedelta(days=30), "a", 1.0), (1, as_of - dt.timedelta(days=30) + dt.timedelta(minutes=15), "a", 1.0)]
    kept = fx.window_of_days(spark.createDataFrame(rows, MART), as_of, 30)
    assert kept.count() == 1


def test_stage_row_counts_have_every_stage(spark, small_dir):
    out = fj.stage_row_counts(spark, small_dir).collect()
    stages = {(r.site_id, r.stage): r.rows for r in out}
    sites = {r.site_id for r in out}
    assert len(stages) == 4 * len(sites)
    for s in sites:
        assert stages[(s, "mart")] >= stages[(s, "wide")] >= stages[(s, "joined")] >= stages[(s, "features")]


def test_reporting_intervals_lower_median(spark):
    base = dt.datetime(2024, 1, 1)
    offs = [0, 10, 30, 60, 61, 3000, 3000]
    rows = [(base + dt.timedelta(seconds=o), "s", "1") for o in offs] + [(base, "t", "1")]
    df = spark.createDataFrame(rows, "time timestamp, sensor_id string, metric string")
    from hygrocast.operators import reports
    out = {r.sensor_id: r for r in reports.reporting_intervals(df, segment_seconds=60).collect()}
    assert list(out) == ["s"]
    # Distinct times 0, 10, 30, 60, 61, 3000: intervals 10, 20, 30, 1, 2939; sorted, position 3 holds 20.
    assert (out["s"].n_intervals, out["s"].median_s, out["s"].max_s) == (5, 20.0, 2939.0)


def test_a_busy_sensors_intervals_are_found_without_joining_its_readings(spark):
    from hygrocast.operators import reports
    df = spark.range(2000).selectExpr("timestamp_micros(id * 7000003 div 2 + id * id) as time", "'plug' as sensor_id")
    times = [k * 7000003 // 2 + k * k for k in range(2000)]
    gaps = sorted(b - a for a, b in zip(times, times[1:]))
    found = reports.reading_intervals(df.unionByName(df), segment_seconds=60)
    assert sorted(r.us for r in found.collect()) == gaps
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
    row = reports.interval_statistics(found).first()
    assert (row.n_intervals, row.median_s, row.max_s) == (1999, gaps[999] / 1e6, gaps[-1] / 1e6)


def test_recent_frame_has_latest(spark, mid_dir):
    fr = fj.recent_frame(spark, mid_dir)
    pdf = fr.select("site_id", "timestamp", "latest_timestamp").toPandas()
    assert (pdf.groupby("site_id").timestamp.max() == pdf.groupby("site_id").latest_timestamp.first()).all()
    names = [c for c in fr.columns if c not in ("site_id", "timestamp", "latest_timestamp")]
    nulls = fr.select([F.count(F.when(F.col(f"`{c}`").isNull(), 1)).alias(c) for c in names]).first()
    assert sum(nulls) == 0 or all(v in (0, len(pdf)) for v in nulls)
    assert isinstance(pdf, pd.DataFrame)


def test_pivot_with_named_columns(spark):
    rows = [(1, T, "a", 1.0), (1, T, "b", 2.0), (2, T, "a", 3.0), (1, T + dt.timedelta(minutes=15), "c", 4.0)]
    wide = sensors.pivot_sensors(spark.createDataFrame(rows, MART), names=["b", "a"])
    assert wide.columns == ["site_id", "timestamp", "b", "a"]
    got = {(r.site_id, r.timestamp): (r.b, r.a) for r in wide.collect()}
    assert got == {(1, T.replace(tzinfo=None)): (2.0, 1.0), (2, T.replace(tzinfo=None)): (None, 3.0),
                   (1, (T + dt.timedelta(minutes=15)).replace(tzinfo=None)): (None, None)}


def test_feature_frame_logs_every_stage(spark, small_dir, caplog):
    with caplog.at_level("INFO", logger="hygrocast.plans.features"):
        rows = fj.feature_frame(spark, small_dir).count()
    told = next(r.args for r in caplog.records if r.msg.startswith("stage row counts"))
    expected = {}
    for r in fj.stage_row_counts(spark, small_dir).collect():
        expected[r.stage] = expected.get(r.stage, 0) + r.rows
    assert told["features"] == rows == expected["features"]
    assert told["mart"] == expected["mart"] and told["joined"] == expected["joined"] and told["wide"] > 0


def test_models_beat_the_mean_and_are_saved(spark, mid_dir):
    """The jobs of the one-hour models, on held-out rows."""
    base = {r.site_id: r.mae_mean for r in mj.persistence_baseline(spark, mid_dir).collect()}
    made = {r.site_id: r for r in mj.train_and_evaluate(spark, mid_dir).collect()}
    assert made.keys() == base.keys() and made[None].mae < base[None] and 0 < made[None].r2 <= 1
    humidity = {r.site_id: r for r in mj.train_humidity_model(spark, mid_dir).collect()}
    assert humidity.keys() == made.keys() and humidity[None].r2 > 0
    importances = mj.train_temperature_model(spark, mid_dir).collect()
    assert [r.feature for r in importances] == list(fx.FEATURE_COLS) and abs(sum(r.importance for r in importances) - 1) < 1e-6
    model = PipelineModel.load(importances[0].model_path)
    assert model.transform(fj.feature_frame(spark, mid_dir).dropna(subset=list(fx.FEATURE_COLS))).filter("isnan(prediction)").count() == 0


def test_lag_model_and_its_recursive_hour(spark, mid_dir):
    trained = {r.site_id: r for r in mj.train_lag_model(spark, mid_dir).collect()}
    assert trained[None].n_train == sum(r.n_train for k, r in trained.items() if k is not None) and trained[None].r2 > 0.5
    steps = {(r.site_id, r.step): r for r in mj.recursive_hour_forecast(spark, mid_dir).collect()}
    first = {r.site_id: r for r in mj.predict_next_step(spark, mid_dir).collect()}
    assert {s for s, _ in steps} == set(first) and len(steps) == 4 * len(first)
    for site, r in first.items():
        assert abs(steps[site, 1].predicted_temp - r.prediction) < 1e-6
        assert [steps[site, k].target_timestamp - r.latest_timestamp for k in (1, 2, 3, 4)] == [dt.timedelta(minutes=15 * k) for k in (1, 2, 3, 4)]


def test_later_fetches_merge_into_the_stored_series(spark, mid_dir):
    whole, merged = wj.weather_series(spark, mid_dir), wj.weather_upsert(spark, mid_dir)
    assert merged.count() == whole.count() > 0
    assert merged.select(whole.columns).exceptAll(whole).count() == 0


def test_busy_and_active_sensors_against_exact_counts(spark, mid_dir):
    readings, topic = ij.readings(spark, mid_dir), ij.topic(spark, mid_dir)
    exact = {r.day: r.n for r in readings.groupBy(F.to_date("time").alias("day")).agg(F.countDistinct(sensor_key("sensor_id")).alias("n")).collect()}
    made = {r.day: r.approx_sensors for r in ij.approx_active_sensors(spark, mid_dir).collect()}
    assert made.keys() == exact.keys() and all(abs(made[d] - n) <= max(2, 0.05 * n) for d, n in exact.items())
    counts = topic.filter("kafka_key is not null").groupBy(F.to_date("kafka_timestamp").alias("day"), "kafka_key").count().toPandas()
    busy = counts[counts["count"] >= 0.04 * counts.groupby("day")["count"].transform("sum")]
    assert len(busy) and sorted(map(tuple, ij.approx_heavy_sensors(spark, mid_dir).collect())) == sorted(busy.itertuples(index=False, name=None))
