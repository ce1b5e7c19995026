"""Forecast log: de-duplication, realised accuracy and idempotent appends.

The log is append-only; a retried run can add a second row for the same
(site, sensor, target time).  The cleaned view keeps the latest row per
key (ties: larger prediction) and skips null or NaN predictions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hygrocast.plans.models import regression_metrics

KEY = ("site_id", "room_sensor", "target_timestamp")


def latest_per_key(log: DataFrame) -> DataFrame:
    """Latest row per key (ties: larger predicted_temp); one aggregation, no window."""
    rest = ["created_at", "predicted_temp", "predicted_hum"]
    best = F.max_by(F.struct(*[F.col(c) for c in rest]), F.struct("created_at", "predicted_temp"))
    return log.groupBy(*KEY).agg(best.alias("_b")).select(*KEY, *[F.col(f"_b.{c}").alias(c) for c in rest])


def usable(log: DataFrame) -> DataFrame:
    p = F.col("predicted_temp")
    return log.filter(p.isNotNull() & ~F.isnan(p))


def clean_log(log: DataFrame) -> DataFrame:
    """One forecast per key with a usable prediction, and how many runs wrote the key."""
    runs = log.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_runs"))
    return latest_per_key(usable(log)).join(runs, list(KEY))


def forecast_pairs(log: DataFrame, mart: DataFrame) -> DataFrame:
    """Cleaned forecasts paired with the mart's actual value at the target bucket."""
    actual = mart.select("site_id", F.col("clean_sensor_name").alias("room_sensor"),
                         F.col("bucket_15min").cast("timestamp_ntz").alias("target_timestamp"),
                         F.col("avg_value").cast("double").alias("actual"))
    return (latest_per_key(usable(log)).join(actual, list(KEY))
            .filter(F.col("actual").isNotNull() & ~F.isnan("actual")))


def accuracy(pairs: DataFrame) -> DataFrame:
    """n, MAE, bias and R² per site and overall."""
    m = regression_metrics(pairs, label="actual", prediction="predicted_temp").withColumnRenamed("n_test", "n")
    bias = (pairs.rollup("site_id").agg(F.avg(F.col("predicted_temp") - F.col("actual")).alias("bias")))
    return m.join(bias, m["site_id"].eqNullSafe(bias["site_id"])).select(
        m["site_id"], "n", "mae", "bias", "r2")


def bias_by_hour(pairs: DataFrame) -> DataFrame:
    err = F.col("predicted_temp") - F.col("actual")
    return (pairs.groupBy(F.hour("target_timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg(err).alias("bias"), F.avg(F.abs(err)).alias("mae")))
