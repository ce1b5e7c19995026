"""Training, evaluation and the scheduled forecast jobs."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hygrocast.functions.timecols import utc_literal
from hygrocast.jobs import common
from hygrocast.jobs.features import default_as_of, feature_frame
from hygrocast.operators import series
from hygrocast.operators.sensors import first_seen, join_per_site, pick_by_keyword
from hygrocast.plans import features as fx
from hygrocast.plans import models as mx
from hygrocast.session import new_location
from hygrocast.sinks.batches import KeyedLog

log = logging.getLogger(__name__)

FORECAST_COLUMNS = ("site_id bigint, created_at timestamp_ntz, target_timestamp timestamp_ntz, room_sensor string, "
                    "predicted_temp double, predicted_hum double")


def forecast_log(path: str) -> KeyedLog:
    """The log of next-step forecasts: one for each site, sensor and target time."""
    return KeyedLog(path, FORECAST_COLUMNS, ("site_id", "room_sensor", "target_timestamp"), "target_timestamp")


def _split(spark: SparkSession, data_dir: str, gap: int = 0) -> DataFrame:
    """The stored feature matrix with its chronological split, stored again."""
    matrix = feature_frame(spark, data_dir)
    return common.store(fx.chronological_split(matrix, gap=gap), spark, "feature_split")


def _fit_and_score(spark: SparkSession, data_dir: str, label: str, save_as: str | None = None):
    split = _split(spark, data_dir)
    train = split.filter((F.col("split") == "train") & F.col(label).isNotNull())
    test = split.filter((F.col("split") == "test") & F.col(label).isNotNull())
    log.info("rows: train %s, test %s", train.count(), test.count())
    model = mx.fit(train, label)
    if save_as:
        path = new_location(spark, save_as)
        model.write().save(path)
        log.info("model saved to %s", path)
    scored = mx.score(model, test)
    return split, model, scored.select("site_id", "timestamp", F.col(label).alias("label"), "prediction")


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hour temperature model on the earlier 80%; holdout MAE and R² per site and overall."""
    _, _, scored = _fit_and_score(spark, data_dir, "target_temp_1h", save_as="temperature_model")
    return mx.regression_metrics(scored)


def score_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test row with its label and the model's prediction."""
    _, _, scored = _fit_and_score(spark, data_dir, "target_temp_1h")
    return scored


def train_humidity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hour absolute-humidity model; holdout metrics per site and overall."""
    _, _, scored = _fit_and_score(spark, data_dir, "target_hum_1h", save_as="humidity_model")
    return mx.regression_metrics(scored)


def train_temperature_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the one-hour temperature model on all training rows; report feature importances."""
    split = _split(spark, data_dir)
    train = split.filter(F.col("split") == "train")
    model = mx.fit(train, "target_temp_1h")
    path = new_location(spark, "temperature_model")
    model.write().save(path)
    importances = model.stages[-1].featureImportances.toArray().tolist()
    rows = [(f, float(w), path) for f, w in zip(fx.FEATURE_COLS, importances)]
    return spark.createDataFrame(rows, "feature string, importance double, model_path string")


def tune_temperature_model(spark: SparkSession, data_dir: str, settings=mx.HOUR_SETTINGS) -> DataFrame:
    """Compare settings of the one-hour temperature model and test the best one.

    ``settings`` lists (rounds, learning rate, least rows a leaf).  Each is
    fitted on the earlier 80% of every site's training rows and judged by
    its mean absolute error on the rest.  Only the best, fitted on all
    training rows and saved, meets the test rows.
    """
    from concurrent.futures import ThreadPoolExecutor

    label = "target_temp_1h"
    split = _split(spark, data_dir)
    train, test = (split.filter(F.col("split") == part).drop("split") for part in ("train", "test"))
    inner = common.store(fx.chronological_split(train), spark, "validation_split")
    fitting, valid = (inner.filter(F.col("split") == part) for part in ("train", "test"))
    n_fit, n_valid = fitting.count(), valid.count()

    def fitted(setting, rows: DataFrame):
        rounds, rate, leaf = setting
        return mx.fit(rows, label, params={**mx.HOUR_MODEL, "maxIter": rounds, "stepSize": rate, "minInstancesPerNode": leaf})

    def error(model, rows: DataFrame) -> float | None:
        return mx.score(model, rows).agg(F.avg(F.abs(F.col(label) - F.col("prediction")))).first()[0]

    # The fits are independent distributed jobs; submit them together.
    with ThreadPoolExecutor(max_workers=4) as pool:
        errors = list(pool.map(lambda setting: error(fitted(setting, fitting), valid), settings))
    best = min(range(len(settings)), key=lambda k: float("inf") if errors[k] is None else errors[k])
    model = fitted(settings[best], train)
    path = new_location(spark, "temperature_model")
    model.write().save(path)
    log.info("model of setting %s saved to %s", settings[best], path)
    mae_test = error(model, test)
    rows = [(int(rounds), float(rate), int(leaf), n_fit, n_valid, errors[k], k == best, mae_test if k == best else None)
            for k, (rounds, rate, leaf) in enumerate(settings)]
    return spark.createDataFrame(rows, "rounds int, learning_rate double, min_leaf_rows int, n_fit bigint, n_valid bigint, "
                                       "mae_valid double, chosen boolean, mae_test double")


def persistence_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout error of naive forecasts: repeat the last value, predict the training mean."""
    return mx.naive_baselines(_split(spark, data_dir))


def rolling_origin_backtest(spark: SparkSession, data_dir: str, first_after_days: int = 14,
                            step_days: int = 7, parallel_fits: int = 4) -> DataFrame:
    """Retrain at weekly origins and score the following week.

    Each origin's model is an independent distributed fit; up to
    ``parallel_fits`` of them are submitted from driver threads at once so
    their jobs share the cluster instead of queueing one after another.
    """
    from concurrent.futures import ThreadPoolExecutor

    matrix = feature_frame(spark, data_dir)
    lo, hi = matrix.agg(F.min("timestamp"), F.max("timestamp")).first()
    origins = []
    origin = lo + dt.timedelta(days=first_after_days) if lo is not None else None
    while origin is not None and origin <= hi:
        origins.append(origin)
        origin = origin + dt.timedelta(days=step_days)

    def evaluate(origin):
        end = origin + dt.timedelta(days=step_days)
        train = matrix.filter(F.col("timestamp") < utc_literal(origin).cast("timestamp_ntz"))
        test = matrix.filter((F.col("timestamp") >= utc_literal(origin).cast("timestamp_ntz")) & (F.col("timestamp") < utc_literal(end).cast("timestamp_ntz")))
        n_train, n_test = train.count(), test.count()
        mae = r2 = None
        if n_train and n_test:
            scored = mx.score(mx.fit(train, "target_temp_1h"), test).withColumnRenamed("target_temp_1h", "label")
            m = mx.regression_metrics(scored).filter(F.col("site_id").isNull()).first()
            mae, r2 = m.mae, m.r2
        return (origin, n_train, n_test, mae, r2)

    with ThreadPoolExecutor(max_workers=max(1, min(parallel_fits, len(origins)))) as pool:
        results = list(pool.map(evaluate, origins))
    return spark.createDataFrame(
        results, "origin timestamp_ntz, n_train bigint, n_test bigint, mae double, r2 double")


# ---------------------------------------------------------------------------
# The scheduled next-step job
# ---------------------------------------------------------------------------

def step_series(spark: SparkSession, data_dir: str, as_of=None, days: int = 30,
                temp_key: str = "temp") -> DataFrame:
    """Per site, the recent frame's temperature column with its previous-row value.

    The frame holds every bucket of the last ``days`` in which any of the
    site's sensors reported; the temperature column is the first name
    containing ``temp`` and is forward- then backward-filled.
    """
    mart = common.mart(spark, data_dir)
    if as_of is None:
        as_of = default_as_of(mart)
    recent = fx.window_of_days(mart, as_of, days)
    if recent.isEmpty():
        raise ValueError(f"no mart rows in the {days} days before {as_of}")
    chosen = pick_by_keyword(first_seen(recent), temp_key, "room_sensor").cache()
    if chosen.isEmpty():
        raise ValueError("no site has a temperature sensor")
    latest = recent.groupBy("site_id").agg(F.max("bucket_15min").cast("timestamp_ntz").alias("latest_timestamp"))
    r = join_per_site(recent, chosen.join(latest, "site_id"))
    frame = (r.groupBy("site_id", "day", "room_sensor", "latest_timestamp", "bucket_15min")
             .agg(F.max(F.when(F.col("clean_sensor_name") == F.col("room_sensor"), F.col("avg_value"))).alias("temp"))
             .select("site_id", "room_sensor", "latest_timestamp", F.col("bucket_15min").cast("timestamp_ntz").alias("timestamp"), "temp"))
    filled = series.forward_backward_fill(frame, ["site_id"], "timestamp", ["temp"])
    prev = series.add_previous(filled, ["site_id"], "timestamp", ["temp"])
    return prev.withColumnRenamed("prev_temp", "temp_lag_1").dropna(subset=["temp", "temp_lag_1"])


def fit_step_model(rows: DataFrame):
    return mx.fit(rows, "temp", ["temp_lag_1"], mx.STEP_MODEL)


def latest_inputs(rows: DataFrame, score_on: str = "value") -> DataFrame:
    """Each site's last usable row, with the value the model is applied to."""
    last = fx.latest_per_key(rows.select("site_id", "timestamp", "room_sensor", "temp", "temp_lag_1",
                                         "latest_timestamp"), ["site_id"])
    src = "temp" if score_on == "value" else "temp_lag_1"
    return last.withColumn("input_value", F.col(src))


def predict_next_step(spark: SparkSession, data_dir: str, score_on: str = "value", as_of=None) -> DataFrame:
    """Next 15-minute temperature of each site from its latest row."""
    rows = common.store(step_series(spark, data_dir, as_of), spark, "step_series")
    model = fit_step_model(rows)
    inputs = latest_inputs(rows, score_on).select("site_id", "latest_timestamp", "input_value",
                                                  F.col("input_value").alias("temp_lag_1"))
    return mx.score(model, inputs).select("site_id", "latest_timestamp", "input_value", "prediction")


def forecast_rows(spark: SparkSession, data_dir: str, as_of=None, created_at=None,
                  score_on: str = "value") -> DataFrame:
    """One forecast row per site, as the scheduled job writes it."""
    mart = common.mart(spark, data_dir)
    as_of = as_of or default_as_of(mart)
    created_at = created_at or as_of
    rows = common.store(step_series(spark, data_dir, as_of), spark, "step_series")
    model = fit_step_model(rows)
    inputs = latest_inputs(rows, score_on).withColumn("temp_lag_1", F.col("input_value"))
    scored = mx.score(model, inputs)
    return scored.select(
        "site_id",
        utc_literal(created_at).cast("timestamp_ntz").alias("created_at"),
        (F.col("latest_timestamp") + F.expr("INTERVAL 15 MINUTES")).alias("target_timestamp"),
        "room_sensor",
        mx.round_half_up(F.col("prediction")).alias("predicted_temp"),
        F.lit(None).cast("double").alias("predicted_hum"))


def forecast_job(spark: SparkSession, data_dir: str, as_of=None, created_at=None, score_on: str = "value",
                 log_path: str | None = None) -> DataFrame:
    """Twice-daily job: fit the lag model on 30 days and append one forecast per site.

    The log at ``log_path`` (see ``forecast_log``) keeps one forecast for
    each site, sensor and target, so a retried run adds nothing.  Returns
    this run's forecast rows.
    """
    rows = forecast_rows(spark, data_dir, as_of, created_at, score_on)
    path = log_path or new_location(spark, "forecast_log")
    stored = common.store(rows, spark, "forecast_run")
    forecast_log(path).append(stored)
    return stored


def recursive_hour_forecast(spark: SparkSession, data_dir: str, steps: int = 4, as_of=None) -> DataFrame:
    """One-hour forecast: the next-step model applied four times per site."""
    rows = common.store(step_series(spark, data_dir, as_of), spark, "step_series")
    model = fit_step_model(rows)
    current = latest_inputs(rows).select("site_id", "latest_timestamp", F.col("temp").alias("temp_lag_1"))
    out = []
    for step in range(1, steps + 1):
        current = mx.score(model, current).select("site_id", "latest_timestamp", "prediction")
        out.append(current.select("site_id", F.lit(step).alias("step"),
                                  (F.col("latest_timestamp") + F.make_dt_interval(
                                      F.lit(0), F.lit(0), F.lit(15 * step))).alias("target_timestamp"),
                                  F.col("prediction").alias("predicted_temp")))
        current = current.select("site_id", "latest_timestamp", F.col("prediction").alias("temp_lag_1"))
    result = out[0]
    for o in out[1:]:
        result = result.unionByName(o)
    return result


def train_lag_model(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Fit the next-step lag model; report its training size and in-sample error per site."""
    rows = common.store(step_series(spark, data_dir, as_of), spark, "step_series")
    model = fit_step_model(rows)
    path = new_location(spark, "step_model")
    model.write().save(path)
    scored = mx.score(model, rows).withColumnRenamed("temp", "label")
    return (mx.regression_metrics(scored).withColumnRenamed("n_test", "n_train")
            .withColumn("model_path", F.lit(path)))
