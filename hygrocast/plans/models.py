"""Boosted-tree forecasts with MLlib, pooled over all homes.

One model is fitted over every site's rows, so training is a distributed
MLlib job whatever the number of homes; scoring is ``model.transform``
over a DataFrame.  Metrics are per site plus one overall row (site_id
null), computed by a single grouped aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hygrocast.plans.features import FEATURE_COLS
from hygrocast.session import ensure_checkpoint_dir

# Settings of the one-hour model: 50 rounds, learning rate 0.05, at least
# 5 rows per leaf, seed 42.  Depth 5 and 255 bins approximate 31-leaf trees.
HOUR_MODEL = dict(maxIter=50, stepSize=0.05, minInstancesPerNode=5, seed=42, maxDepth=5, maxBins=255)
# Rounds, learning rate and least rows a leaf to compare when tuning it; its own come first.
HOUR_SETTINGS = ((50, 0.05, 5), (50, 0.1, 5), (50, 0.2, 5), (50, 0.1, 20))
# Settings of the scheduled next-step model: 50 rounds with the library
# defaults of the original job (learning rate 0.1, at least 20 rows per leaf).
STEP_MODEL = dict(maxIter=50, stepSize=0.1, minInstancesPerNode=20, seed=42, maxDepth=5, maxBins=255)


# Stands for a missing feature value.
MISSING = -9999.0


def fit(train: DataFrame, label: str, features: Sequence[str] = FEATURE_COLS,
        params: dict | None = None) -> PipelineModel:
    """Fit ``label`` on ``features``; rows without a label are skipped.

    A missing feature counts as ``MISSING``, which no measurement reaches,
    here and in ``score``: trees tell it apart, and no row is lost.

    Boosting keeps running predictions for every round; with a checkpoint
    folder set, MLlib checkpoints them every ``checkpointInterval`` rounds
    so a lost executor never replays the whole ensemble.
    """
    ensure_checkpoint_dir(train.sparkSession)
    params = {"checkpointInterval": 10, **(HOUR_MODEL if params is None else params)}
    rows = train.dropna(subset=[label]).fillna(MISSING, subset=list(features))
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol=label, predictionCol="prediction", **params)
    return Pipeline(stages=[assembler, gbt]).fit(rows)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    inputs = model.stages[0].getInputCols()
    filled = rows.withColumns({f"_given_{c}": F.col(c) for c in inputs}).fillna(MISSING, subset=inputs)
    scored = model.transform(filled).drop("features")
    return scored.withColumns({c: F.col(f"_given_{c}") for c in inputs}).drop(*[f"_given_{c}" for c in inputs])


def regression_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction",
                       key: str = "site_id") -> DataFrame:
    """n_test, MAE and R² per ``key`` and overall (``key`` null).

    R² is 1 - SSE/SST around the group's label mean; with constant labels
    it is 1 for exact predictions and 0 otherwise.
    """
    y, p = F.col(label), F.col(prediction)
    agg = (scored.rollup(key)
           .agg(F.count(F.lit(1)).alias("n_test"),
                F.avg(F.abs(y - p)).alias("mae"),
                F.sum((y - p) * (y - p)).alias("sse"),
                F.sum(y).alias("sy"), F.sum(y * y).alias("syy"))
           .withColumn("sst", F.greatest(F.lit(0.0), F.col("syy") - F.col("sy") * F.col("sy") / F.col("n_test"))))
    # A floor for "constant labels" that absorbs rounding in the sums.
    tiny = F.lit(1e-12) * F.greatest(F.lit(1.0), F.col("syy"))
    r2 = (F.when(F.col("sst") > tiny, F.lit(1.0) - F.col("sse") / F.col("sst"))
          .when(F.col("sse") <= tiny, F.lit(1.0)).otherwise(F.lit(0.0)))
    return agg.select(F.col(key).cast("long").alias(key), F.col("n_test").cast("long"), "mae", r2.alias("r2"))


def naive_baselines(split: DataFrame, label: str = "target_temp_1h", last: str = "indoor_temp",
                    key: str = "site_id") -> DataFrame:
    """Holdout error of "repeat the last value" and "predict the training mean"."""
    train = split.filter(F.col("split") == "train")
    test = split.filter(F.col("split") == "test")
    site_mean = train.groupBy(key).agg(F.avg(label).alias("_site_mean"))
    all_mean = train.agg(F.avg(label)).first()[0]
    t = test.join(site_mean, key, "left").withColumn("_all_mean", F.lit(all_mean).cast("double"))
    y = F.col(label)
    per_site = (t.groupBy(key).agg(F.count(F.lit(1)).alias("n_test"),
                                  F.avg(F.abs(y - F.col(last))).alias("mae_last"),
                                  F.avg(F.abs(y - F.col("_site_mean"))).alias("mae_mean")))
    overall = t.agg(F.count(F.lit(1)).alias("n_test"),
                    F.avg(F.abs(y - F.col(last))).alias("mae_last"),
                    F.avg(F.abs(y - F.col("_all_mean"))).alias("mae_mean")
                    ).select(F.lit(None).cast("long").alias(key), "n_test", "mae_last", "mae_mean")
    return per_site.select(F.col(key).cast("long"), "n_test", "mae_last", "mae_mean").unionByName(overall)


def round_half_up(c, places: int = 2):
    """Round half away from zero (Spark's ``round``), as stored forecasts are."""
    return F.round(c, places)
