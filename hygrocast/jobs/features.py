"""Jobs that build the per-site modelling frames."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hygrocast.functions.psychro import absolute_humidity, dew_point
from hygrocast.jobs import common
from hygrocast.operators import series
from hygrocast.operators.sensors import indoor_pair, pivot_sensors, require_selection, select_by_kind, selection_report
from hygrocast.operators.weather import site_weather as weather_per_site
from hygrocast.plans import features as fx
from hygrocast.sources.tables import read_table


def select_sensors(spark: SparkSession, data_dir: str, temp_key: str = "temperatur",
                   hum_key: str = "feuchtigkeit") -> DataFrame:
    """Each site's indoor temperature and humidity sensor, chosen by name keyword."""
    mart = common.mart(spark, data_dir)
    sel = common.selection(spark, data_dir, temp_key, hum_key)
    report_missing(selection_report(mart, sel), spark)
    return sel


def select_sensors_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's indoor temperature and humidity sensor, chosen by registry kind and room."""
    mart = common.mart(spark, data_dir)
    sel = common.store(select_by_kind(mart, read_table(spark, data_dir, "sensors")), spark, "sensor_pairs")
    report_missing(selection_report(mart, sel), spark)
    return require_selection(sel)


def report_missing(missing: DataFrame, spark: SparkSession) -> None:
    """Store the sites without a sensor pair, and log how many there are."""
    report = common.store(missing, spark, "sites_without_sensor_pair")
    if n := report.count():
        fx.log.warning("%s sites without a sensor pair, listed in %s", n, report.inputFiles()[0].rsplit("/", 1)[0])


def pivot_mart(spark: SparkSession, data_dir: str, names=None) -> DataFrame:
    """The mart pivoted wide: one row per site and bucket, one column per sensor name."""
    return pivot_sensors(common.mart(spark, data_dir), names)


def joined_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indoor pair buckets with same-time outdoor weather (inner join)."""
    indoor = indoor_pair(common.mart(spark, data_dir), common.selection(spark, data_dir))
    return fx.join_weather(indoor, common.sites(spark, data_dir), common.outdoor_series(spark, data_dir))


def filled_sensors(wide: DataFrame, latest: str | None = None) -> DataFrame:
    """Fill the sensor columns (all after the first two) of a wide frame per site; ``latest`` names a column for its last time.

    They go by their place, as sensor names may hold dots or differ only in case.
    """
    plain = wide.toDF("site_id", "timestamp", *[f"sensor_{k}" for k in range(len(wide.columns) - 2)])
    filled = series.fill_wide(plain, ["site_id"], "timestamp", plain.columns[2:], latest=latest)
    return filled.toDF(*wide.columns, *([latest] if latest else []))


def filled_wide(spark: SparkSession, data_dir: str, names=None) -> DataFrame:
    """The wide mart with every sensor column forward- then backward-filled per site."""
    mart = common.mart(spark, data_dir)
    return filled_sensors(pivot_sensors(mart, names))


def feature_frame(spark: SparkSession, data_dir: str, store: bool = True) -> DataFrame:
    """The training frame, stored as a table; stage row counts are logged.

    The joined indoor/weather rows are persisted while the matrix is
    built: the ordered steps read them twice (rows and per-segment
    summaries), and keeping them avoids recomputing the mart aggregation
    and the weather expansion for the second read.
    """
    sink: dict = {}
    mart = common.mart(spark, data_dir)
    indoor = fx.observed(indoor_pair(mart, common.selection(spark, data_dir)), "wide", sink)
    joined = fx.observed(fx.join_weather(indoor, common.sites(spark, data_dir),
                                         common.outdoor_series(spark, data_dir)), "joined", sink)
    if not store:
        return fx.features_from_joined(joined)
    joined = joined.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stored = common.store(fx.features_from_joined(joined), spark, "feature_matrix")
    finally:
        joined.unpersist()
    # Both counts come from the tables' footers.
    fx.log_observed(sink, mart=mart.count(), features=stored.count())
    return stored


def lag_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-offset lags and targets on the filled joined rows, before any row is dropped."""
    joined = joined_weather(spark, data_dir)
    full = fx.features_from_joined(joined, drop_incomplete=False)
    return full.select("site_id", "timestamp", "indoor_temp_lag_1h", "indoor_hum_lag_1h",
                       "target_temp_1h", "target_hum_1h")


def humidity_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute humidity inside and outside on the unfilled joined rows."""
    j = joined_weather(spark, data_dir)
    return j.select("site_id", "timestamp",
                    absolute_humidity("indoor_temp", "indoor_hum").alias("indoor_abs_humidity"),
                    absolute_humidity("outdoor_temp", "outdoor_humidity").alias("outdoor_abs_humidity")
                    ).withColumn("ah_gap", F.col("indoor_abs_humidity") - F.col("outdoor_abs_humidity"))


def site_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outdoor 15-minute weather per site."""
    return weather_per_site(common.sites(spark, data_dir), common.outdoor_series(spark, data_dir))


def outdoor_dew_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outdoor dew point per site and timestamp."""
    sw = site_weather(spark, data_dir)
    return sw.select("site_id", "timestamp", dew_point("outdoor_temp", "outdoor_humidity").alias("dew_point"))


def grid_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature matrix on a gap-free 15-minute grid per site."""
    joined = joined_weather(spark, data_dir)
    grid = fx.regular_grid(joined, site_weather(spark, data_dir))
    return fx.features_from_joined(grid)


def split_rows(spark: SparkSession, data_dir: str, gap: int = 0) -> DataFrame:
    """Chronological 80/20 split of each site's feature rows."""
    matrix = feature_frame(spark, data_dir)
    return fx.chronological_split(matrix, gap=gap).select("site_id", "timestamp", "split")


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per site at each stage of the offline job; fails on an empty mart."""
    mart = common.mart(spark, data_dir)
    if mart.isEmpty():
        raise ValueError("the climate mart is empty")
    sel = common.selection(spark, data_dir)
    all_wide = mart.select("site_id", "bucket_15min").distinct()
    joined = fx.join_weather(indoor_pair(mart, sel), common.sites(spark, data_dir),
                             common.outdoor_series(spark, data_dir))
    matrix = fx.features_from_joined(joined)
    return fx.stage_counts(mart, all_wide, joined, matrix)


def latest_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest bucket per site (the forecast origin) and the next bucket."""
    m = common.mart(spark, data_dir)
    latest = m.groupBy("site_id").agg(F.max("bucket_15min").cast("timestamp_ntz").alias("latest"))
    return latest.withColumn("target", F.col("latest") + F.expr("INTERVAL 15 MINUTES"))


def recent_frame(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None,
                 days: int = 30, names=None) -> DataFrame:
    """The last ``days`` of each site's buckets, pivoted wide and gap-filled."""
    mart = common.mart(spark, data_dir)
    if as_of is None:
        as_of = default_as_of(mart)
    kept = fx.window_of_days(mart, as_of, days)
    if kept.isEmpty():
        raise ValueError(f"no mart rows in the {days} days before {as_of}")
    return filled_sensors(pivot_sensors(kept, names), "latest_timestamp")


def default_as_of(mart: DataFrame) -> dt.datetime:
    """The run clock for replays: the end of the mart's last bucket."""
    latest = mart.agg(F.max("bucket_15min").cast("timestamp_ntz")).first()[0]
    if latest is None:
        raise ValueError("the climate mart is empty")
    return latest + dt.timedelta(minutes=15)


def mart_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart's three columns per site, bucket as UTC wall clock and means as doubles."""
    m = common.mart(spark, data_dir)
    return m.select("site_id", F.col("bucket_15min").cast("timestamp_ntz").alias("timestamp"),
                    "clean_sensor_name", "avg_value")


def trailing_window(spark: SparkSession, data_dir: str, as_of=None, days: int = 30) -> DataFrame:
    """Mart rows strictly after ``as_of - days``, no upper bound (pushed down to the scan)."""
    mart = common.mart(spark, data_dir)
    return fx.window_of_days(mart, as_of or default_as_of(mart), days)


def latest_feature_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's last row with all required inputs, its targets still unknown: what a forecast starts from."""
    rows = fx.features_from_joined(joined_weather(spark, data_dir), drop_incomplete=False)
    return fx.latest_per_key(rows.dropna(subset=list(fx.REQUIRED_INPUTS)), ["site_id"])


def vapour_pressures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saturation and actual vapour pressure (hPa) inside and outside per site and bucket."""
    from hygrocast.functions.psychro import saturation_pressure, vapor_pressure
    j = joined_weather(spark, data_dir)
    return j.select("site_id", "timestamp",
                    saturation_pressure("indoor_temp").alias("indoor_es_hpa"),
                    vapor_pressure("indoor_temp", "indoor_hum").alias("indoor_e_hpa"),
                    saturation_pressure("outdoor_temp").alias("outdoor_es_hpa"),
                    vapor_pressure("outdoor_temp", "outdoor_humidity").alias("outdoor_e_hpa"))


def assembled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows as the model sees them: the seven inputs in order as one vector."""
    from pyspark.ml.feature import VectorAssembler
    matrix = feature_frame(spark, data_dir).dropna(subset=list(fx.FEATURE_COLS))
    assembler = VectorAssembler(inputCols=list(fx.FEATURE_COLS), outputCol="features")
    return assembler.transform(matrix).select("site_id", "timestamp", "features", "target_temp_1h")
