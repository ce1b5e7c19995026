import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from hygrocast.jobs import models as mj
from hygrocast.plans import features as fx
from hygrocast.plans import models as mx

T0 = dt.datetime(2024, 6, 1)


def test_metrics_match_hand_values(spark):
    df = spark.createDataFrame([(1, float(y), float(p)) for y, p in [(20, 20.5), (21, 21), (22, 21.5), (23, 24)]],
                               "site_id long, label double, prediction double")
    rows = {r.site_id: r for r in mx.regression_metrics(df).collect()}
    assert rows[1].mae == pytest.approx(0.5) and rows[1].r2 == pytest.approx(0.7)
    assert rows[None].n_test == 4


def test_constant_labels(spark):
    df = spark.createDataFrame([(1, 5.0, 5.0), (1, 5.0, 5.0), (2, 5.0, 5.0), (2, 5.0, 6.0)],
                               "site_id long, label double, prediction double")
    rows = {r.site_id: r.r2 for r in mx.regression_metrics(df).collect()}
    assert rows[1] == 1.0 and rows[2] == 0.0


def _learnable(spark, sites=2, days=6):
    rows = []
    for s in range(sites):
        for i in range(days * 96):
            hour = (i % 96) / 4.0
            out_t = 15 + 8 * math.sin(2 * math.pi * (hour - 9) / 24)
            rad = max(0.0, 600 * math.sin(2 * math.pi * (hour - 6) / 24))
            t = 20 + 0.15 * out_t + 0.003 * rad + 0.3 * s
            rows.append((s, T0 + dt.timedelta(minutes=15 * i), t, 50.0 + 5 * math.cos(i / 30.0), out_t, 60.0, rad))
    return spark.createDataFrame(rows, "site_id long, timestamp timestamp_ntz, indoor_temp double, indoor_hum double, "
                                       "outdoor_temp double, outdoor_humidity double, solar_radiation double")


def test_hour_model_beats_training_mean(spark):
    matrix = fx.features_from_joined(_learnable(spark)).cache()
    split = fx.chronological_split(matrix).cache()
    train = split.filter("split = 'train'")
    test = split.filter("split = 'test'")
    model = mx.fit(train, "target_temp_1h")
    scored = mx.score(model, test).withColumnRenamed("target_temp_1h", "label")
    overall = mx.regression_metrics(scored).filter(F.col("site_id").isNull()).first()
    base = mx.naive_baselines(split).filter(F.col("site_id").isNull()).first()
    assert overall.n_test == base.n_test
    assert overall.mae < base.mae_mean


def test_next_step_scores_value_or_lag(spark, scratch):
    # A series alternating 18 and 22, ending on 22: the next step after 22 is 18.
    n = 400
    rows = [(1, T0 + dt.timedelta(minutes=15 * i), "wohnzimmer_temperatur", 18.0 if i % 2 == 0 else 22.0)
            for i in range(n)]
    folder = os.path.join(scratch, "alternating")
    spark.createDataFrame(rows, "site_id long, bucket_15min timestamp, clean_sensor_name string, avg_value double") \
        .coalesce(1).write.parquet(os.path.join(folder, "climate_mart.parquet"))
    assert rows[-1][3] == 22.0
    by_value = mj.predict_next_step(spark, folder).first()
    by_lag = mj.predict_next_step(spark, folder, score_on="lag").first()
    assert by_value.input_value == 22.0 and by_value.prediction == pytest.approx(18.0, abs=0.5)
    assert by_lag.input_value == 18.0 and by_lag.prediction == pytest.approx(22.0, abs=0.5)
    log_path = os.path.join(scratch, "forecast_log")
    first = mj.forecast_job(spark, folder, log_path=log_path).first()
    again = mj.forecast_job(spark, folder, log_path=log_path).first()
    assert first.target_timestamp == T0 + dt.timedelta(minutes=15 * n)
    assert first.room_sensor == "wohnzimmer_temperatur" and first.predicted_hum is None
    assert first.predicted_temp == round(first.predicted_temp, 2)
    assert again.target_timestamp == first.target_timestamp
    assert mj.forecast_log(log_path).read(spark).count() == 1


def test_tuning_chooses_the_least_validation_error(spark, small_dir):
    made = mj.tune_temperature_model(spark, small_dir, settings=[(2, 0.05, 5), (10, 0.2, 5)]).collect()
    best = min(made, key=lambda r: r.mae_valid)
    assert [r.chosen for r in made] == [r is best for r in made]
    assert [r.mae_test is None for r in made] == [not r.chosen for r in made]
    assert made[0].n_fit > made[0].n_valid > 0
