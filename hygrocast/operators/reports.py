"""Operational reports over readings, the registry and the mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hygrocast.functions.timecols import utc_literal
from hygrocast.functions import events as ev
from hygrocast.operators import series
from hygrocast.operators.staging import registry_by_key


def daily_climate(mart: DataFrame) -> DataFrame:
    """Daily minimum, mean of bucket means and maximum per site and sensor."""
    m = mart.filter(F.col("avg_value").isNotNull())
    return (m.groupBy("site_id", "clean_sensor_name", F.to_date("bucket_15min").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("avg_value").alias("min_value"),
                 F.avg("avg_value").alias("mean_value"), F.max("avg_value").alias("max_value")))


def hourly_rollup(mart: DataFrame) -> DataFrame:
    """Hourly means of the 15-minute means per site and sensor."""
    m = mart.filter(F.col("avg_value").isNotNull())
    return (m.groupBy("site_id", "clean_sensor_name", F.date_trunc("hour", "bucket_15min").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_buckets"), F.avg("avg_value").alias("avg_value")))


def sensor_gaps(mart: DataFrame, min_missing: int = 4) -> DataFrame:
    """Outages: runs of at least ``min_missing`` missing buckets per mart sensor."""
    keys = ["site_id", "clean_sensor_name"]
    b = mart.select(*keys, "bucket_15min").distinct()
    prev = series.add_previous(b, keys, "bucket_15min", ["bucket_15min"])
    diff_s = F.unix_seconds("bucket_15min") - F.unix_seconds("prev_bucket_15min")
    missing = (F.floor(diff_s / F.lit(900)) - 1).cast("long")
    return (prev.filter(F.col("prev_bucket_15min").isNotNull())
            .withColumn("missing", missing)
            .filter(F.col("missing") >= min_missing)
            .select(*keys, (F.col("prev_bucket_15min") + F.expr("INTERVAL 15 MINUTES")).alias("gap_start"),
                    F.col("bucket_15min").alias("gap_end"), "missing"))


def last_seen(readings: DataFrame, sensors: DataFrame, as_of, stale_after_hours: float = 6.0) -> DataFrame:
    """Per registered sensor: readings count, last time and staleness at ``as_of``."""
    per_key = (readings.groupBy(ev.sensor_key("sensor_id").alias("_key"))
               .agg(F.count(F.lit(1)).alias("n_readings"), F.max("time").alias("last_time")))
    reg = sensors.select("sensor_id", "site_id", ev.sensor_key("sensor_id").alias("_key"))
    out = reg.join(per_key, "_key", "left")
    limit = utc_literal(as_of) - F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), F.lit(float(stale_after_hours) * 3600.0))
    return out.select("sensor_id", "site_id", F.coalesce("n_readings", F.lit(0)).cast("long").alias("n_readings"),
                      "last_time", (F.col("last_time").isNull() | (F.col("last_time") < limit)).alias("stale"))


def unknown_sensors(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Reporting sensor ids that the registry does not know."""
    per_key = (readings.groupBy(ev.sensor_key("sensor_id").alias("sensor_key"))
               .agg(F.count(F.lit(1)).alias("n_readings"), F.min("time").alias("first_time"),
                    F.max("time").alias("last_time")))
    reg = sensors.select(ev.sensor_key("sensor_id").alias("sensor_key"))
    return per_key.join(reg, "sensor_key", "left_anti")


def payload_profile_from_readings(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Per site and sensor name: how many payloads are numeric, objects, bare numbers or other.

    Counted per normalised sensor id first; only those counts are joined
    to the registry and summed per site and name.
    """
    shape = ev.payload_shape("metric")
    keyed = readings.select(ev.sensor_key("sensor_id").alias("_key"), shape.alias("_shape"),
                            ev.reading_value("metric").alias("value"))
    per_key = (keyed.groupBy("_key")
               .agg(F.count(F.lit(1)).alias("n"), F.count("value").alias("n_numeric"),
                    F.count(F.when(F.col("_shape") == "object", 1)).alias("n_object"),
                    F.count(F.when(F.col("_shape") == "bare_number", 1)).alias("n_bare_number"),
                    F.count(F.when(F.col("_shape") == "other", 1)).alias("n_other")))
    reg = registry_by_key(sensors)
    named = per_key.join(reg, "_key", "left").select(
        F.col("reg_site_id").alias("site_id"),
        F.coalesce(F.col("reg_clean_sensor_name"), F.col("_key")).alias("clean_sensor_name"),
        "n", "n_numeric", "n_object", "n_bare_number", "n_other")
    counts = ("n", "n_numeric", "n_object", "n_bare_number", "n_other")
    return named.groupBy("site_id", "clean_sensor_name").agg(*[F.sum(c).alias(c) for c in counts])


# Physically plausible ranges: temperature in °C, relative humidity in %.
TEMPERATURE_RANGE = (-40.0, 60.0)
HUMIDITY_RANGE = (0.0, 100.0)


def implausible(staged_extra: DataFrame) -> DataFrame:
    """Temperature or humidity readings outside their physical range."""
    v = F.col("value")
    t_lo, t_hi = TEMPERATURE_RANGE
    h_lo, h_hi = HUMIDITY_RANGE
    bad = (((F.col("kind") == "temperature") & ((v < t_lo) | (v > t_hi)))
           | ((F.col("kind") == "humidity") & ((v < h_lo) | (v > h_hi))))
    return staged_extra.filter(v.isNotNull() & bad).select("time", "sensor_id", "kind", "value")


def implausible_from_readings(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """``implausible`` over landed readings, filtering before the registry join.

    A value inside both ranges is plausible for either kind, so only
    readings outside their intersection reach the join.
    """
    value = ev.reading_value("metric")
    lo = max(TEMPERATURE_RANGE[0], HUMIDITY_RANGE[0])
    hi = min(TEMPERATURE_RANGE[1], HUMIDITY_RANGE[1])
    v = readings.select("time", "sensor_id", "metric", value.alias("value"))
    suspects = v.filter((F.col("value") < lo) | (F.col("value") > hi))
    reg = registry_by_key(sensors).select("_key", F.col("reg_kind").alias("kind"))
    staged = suspects.withColumn("_key", ev.sensor_key("sensor_id")).join(reg, "_key")
    return implausible(staged)


def reading_intervals(readings: DataFrame, segment_seconds: int = 3600) -> DataFrame:
    """Microseconds between consecutive distinct reading times of every sensor, one row each (``us``).

    Times are sorted per sensor and segment, so a busy sensor is dealt over
    many tasks; repeated times differ by nothing and drop out.  The intervals
    between segments come from the first and last time of each.
    """
    times = readings.dropna(subset=["sensor_id", "time"]).select(
        "sensor_id", F.unix_micros("time").alias("at"), series.segment_of("time", segment_seconds).alias(series.SEG))
    before = F.lag("at").over(Window.partitionBy("sensor_id", series.SEG).orderBy("at"))
    inside = times.select("sensor_id", (F.col("at") - before).alias("us")).filter("us > 0")
    ends = times.groupBy("sensor_id", series.SEG).agg(F.min("at").alias("first"), F.max("at").alias("last"))
    last_before = F.lag("last").over(Window.partitionBy("sensor_id").orderBy(series.SEG))
    return inside.unionByName(ends.select("sensor_id", (F.col("first") - last_before).alias("us")).filter("us is not null"))


def interval_statistics(intervals: DataFrame) -> DataFrame:
    """Per sensor: number, lower median and maximum of its intervals.

    The exact lower median is narrowed down from counts: the second that
    holds it, the millisecond within, then the microsecond.  So no sensor's
    intervals are ever sorted in one task.
    """
    whole = Window.partitionBy("sensor_id")
    up_to = whole.orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    kept = ["sensor_id", "n", "longest"]

    def holding_rank(counts: DataFrame) -> DataFrame:
        found = counts.withColumn("left", F.col("rank") - F.sum("c").over(up_to) + F.col("c")).filter("left between 1 and c")
        return found.select(*kept, "bin", F.col("left").alias("rank"))

    seconds = intervals.groupBy("sensor_id", F.expr("us div 1000000").alias("bin")).agg(F.count(F.lit(1)).alias("c"), F.max("us").alias("longest"))
    median = holding_rank(seconds.withColumns({"n": F.sum("c").over(whole), "longest": F.max("longest").over(whole)})
                          .withColumn("rank", F.expr("(n + 1) div 2")))
    for wide, narrow in ((1_000_000, 1_000), (1_000, 1)):
        inside = intervals.withColumn("bin", F.expr(f"us div {wide}")).join(median, ["sensor_id", "bin"])
        median = holding_rank(inside.groupBy(*kept, "rank", F.expr(f"us div {narrow}").alias("bin")).agg(F.count(F.lit(1)).alias("c")))
    return median.select("sensor_id", F.col("n").alias("n_intervals"), (F.col("bin") / F.lit(1_000_000.0)).alias("median_s"),
                         (F.col("longest") / F.lit(1_000_000.0)).alias("max_s"))


def reporting_intervals(readings: DataFrame, segment_seconds: int = 3600) -> DataFrame:
    """Per sensor: number, lower median and maximum of seconds between distinct reading times."""
    return interval_statistics(reading_intervals(readings, segment_seconds))


def top_sensors_per_day(readings: DataFrame, k: int = 10, buckets: int = 64) -> DataFrame:
    """The ``k`` sensors with most readings per UTC day (ties by id).

    Exact two-stage top-k: each day's sensors are spread over ``buckets``
    hash buckets and ranked there first, so no task ever ranks a whole
    day; the final ranking sees at most ``k * buckets`` rows per day.
    """
    counts = readings.groupBy(F.to_date("time").alias("day"), "sensor_id").agg(F.count(F.lit(1)).alias("n"))
    order = [F.desc("n"), F.col("sensor_id")]
    local = Window.partitionBy("day", F.pmod(F.xxhash64("sensor_id"), F.lit(buckets))).orderBy(*order)
    candidates = counts.withColumn("_r", F.row_number().over(local)).filter(F.col("_r") <= k)
    w = Window.partitionBy("day").orderBy(*order)
    return (candidates.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("day", F.col("rank").cast("int"), "sensor_id", "n"))


def heavy_keys_per_day(raw: DataFrame, min_share: float = 0.04) -> DataFrame:
    """Busiest topic keys per UTC day (heavy hitters), for skew monitoring.

    Counts are exact: they are pre-aggregated per key and day before the
    shuffle, so a hot key costs no more than any other.  A key is kept
    when its share of the day's keyed records reaches ``min_share``.
    """
    keyed = raw.filter(F.col("kafka_key").isNotNull()).withColumn("day", F.to_date("kafka_timestamp"))
    counts = keyed.groupBy("day", "kafka_key").agg(F.count(F.lit(1)).alias("est_count"))
    day_total = keyed.groupBy("day").agg(F.count(F.lit(1)).alias("_total"))
    return (counts.join(day_total, "day").filter(F.col("est_count") >= F.col("_total") * F.lit(min_share))
            .select("day", "kafka_key", "est_count"))


def quantiles_from_readings(readings: DataFrame, sensors: DataFrame, k: int = 2000) -> DataFrame:
    """Approximate median and 95th percentile per site and sensor name from mergeable sketches.

    One KLL sketch per normalised sensor id is built map-side, only the
    sketches are joined to the registry, and sketches of ids sharing a
    site and name are merged.  With ``k`` = 2000 the rank error stays far
    below 1 % of the count.
    """
    keyed = readings.select(ev.sensor_key("sensor_id").alias("_key"), ev.reading_value("metric").alias("value"))
    per_key = keyed.groupBy("_key").agg(F.kll_sketch_agg_double("value", F.lit(k)).alias("_sk"),
                                        F.count("value").alias("n"))
    named = per_key.join(registry_by_key(sensors), "_key", "left").select(
        F.col("reg_site_id").alias("site_id"),
        F.coalesce(F.col("reg_clean_sensor_name"), F.col("_key")).alias("clean_sensor_name"), "_sk", "n")
    merged = (named.groupBy("site_id", "clean_sensor_name")
              .agg(F.kll_merge_agg_double("_sk", F.lit(k)).alias("_sk"), F.sum("n").alias("n"))
              .filter(F.col("n") > 0))
    return merged.select("site_id", "clean_sensor_name", "n",
                         F.kll_sketch_get_quantile_double("_sk", F.lit(0.5)).alias("p50"),
                         F.kll_sketch_get_quantile_double("_sk", F.lit(0.95)).alias("p95"))


def active_sensors_per_day(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct reporting sensors per UTC day (HyperLogLog++)."""
    return (readings.groupBy(F.to_date("time").alias("day"))
            .agg(F.approx_count_distinct(ev.sensor_key("sensor_id"), rsd).alias("approx_sensors")))


def site_inventory(sites: DataFrame, rooms: DataFrame, sensors: DataFrame, mart: DataFrame,
                   selection: DataFrame) -> DataFrame:
    """Per site: rooms, registered sensors by kind, mart names and whether a sensor pair exists."""
    r = rooms.groupBy("site_id").agg(F.count(F.lit(1)).alias("n_rooms"))
    s = (sensors.groupBy("site_id")
         .agg(F.count(F.lit(1)).alias("n_sensors"),
              F.count(F.when(F.col("kind") == "temperature", 1)).alias("n_temp"),
              F.count(F.when(F.col("kind") == "humidity", 1)).alias("n_hum")))
    m = mart.groupBy("site_id").agg(F.countDistinct("clean_sensor_name").alias("n_mart_names"))
    p = selection.select("site_id", F.lit(True).alias("has_pair"))
    out = sites.select("site_id")
    for part in (r, s, m, p):
        out = out.join(part, "site_id", "left")
    return out.select("site_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                   for c in ("n_rooms", "n_sensors", "n_temp", "n_hum", "n_mart_names")],
                      F.coalesce(F.col("has_pair"), F.lit(False)).alias("has_pair"))


def weather_coverage(mart: DataFrame, site_weather_df: DataFrame) -> DataFrame:
    """Share of each site's mart buckets that have same-time outdoor temperature."""
    buckets = mart.select("site_id", F.col("bucket_15min").cast("timestamp_ntz").alias("timestamp")).distinct()
    w = site_weather_df.filter(F.col("outdoor_temp").isNotNull()).select("site_id", "timestamp", F.lit(1).alias("_w"))
    j = buckets.join(w, ["site_id", "timestamp"], "left")
    return (j.groupBy("site_id").agg(F.count(F.lit(1)).alias("n_buckets"), F.count("_w").alias("n_with_weather"))
            .withColumn("share", F.col("n_with_weather") / F.col("n_buckets")))
