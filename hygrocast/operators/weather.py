"""Outdoor weather: fetch checks, 15-minute grids and the merged series.

A weather fetch covers ``[start_epoch, end_epoch)`` on a 15-minute grid;
value ``i`` of each of its three arrays belongs to grid point ``i``.
Fetches for one coordinate overlap; the most recent fetch wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hygrocast.functions.timecols import BUCKET_SECONDS, epoch_to_wall_clock
from hygrocast.sources.tables import null_nan

ARRAYS = ("temperature_2m", "relative_humidity_2m", "direct_radiation")
SERIES_COLS = ("outdoor_temp", "outdoor_humidity", "solar_radiation")


def grid_length(start="start_epoch", end="end_epoch") -> Column:
    """Number of 15-minute grid points strictly before ``end`` (0 if end <= start)."""
    span = F.col(end) - F.col(start)
    return F.when(span > 0, F.ceil(span / F.lit(BUCKET_SECONDS))).otherwise(F.lit(0)).cast("long")


def is_valid_fetch() -> Column:
    """All three arrays have exactly one value per grid point."""
    n = grid_length()
    return ((F.size("temperature_2m") == n) & (F.size("relative_humidity_2m") == n)
            & (F.size("direct_radiation") == n))


def _bad_elements(arr: str) -> Column:
    return F.size(F.filter(F.col(arr), lambda x: x.isNull() | F.isnan(x)))


def fetch_check(responses: DataFrame) -> DataFrame:
    """One quality row per fetch: grid length, array lengths, NaN count, validity."""
    return responses.select(
        "fetch_id",
        grid_length().alias("grid_len"),
        F.size("temperature_2m").alias("len_temp"),
        F.size("relative_humidity_2m").alias("len_rh"),
        F.size("direct_radiation").alias("len_rad"),
        (_bad_elements("temperature_2m") + _bad_elements("relative_humidity_2m")
         + _bad_elements("direct_radiation")).cast("long").alias("nan_count"),
        is_valid_fetch().alias("valid"),
        epoch_to_wall_clock("start_epoch").alias("first_ts"),
        epoch_to_wall_clock("end_epoch").alias("end_ts"),
    )


def invalid_fetches(responses: DataFrame) -> DataFrame:
    """Fetches whose arrays do not match their grid, with the lengths."""
    return fetch_check(responses).filter(~F.col("valid"))


def time_grid(responses: DataFrame) -> DataFrame:
    """One row per fetch and grid timestamp ``start + k * 15 min`` before ``end``."""
    n = grid_length()
    ks = F.when(n > 0, F.sequence(F.lit(0).cast("long"), n - 1))
    return (responses.select("fetch_id", "start_epoch", F.explode(ks).alias("k"))
            .select("fetch_id",
                    epoch_to_wall_clock(F.col("start_epoch") + F.col("k") * BUCKET_SECONDS).alias("timestamp"),
                    F.col("k").cast("int").alias("k")))


def weather_rows(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid fetches expanded to one row per fetch and grid point.

    Floats are widened to double and NaN becomes null.  ``keep`` names
    extra fetch columns to carry along (such as coordinates).
    """
    valid = responses.filter(is_valid_fetch())
    zipped = F.arrays_zip(*[F.col(a) for a in ARRAYS])
    exploded = valid.select("fetch_id", "start_epoch", *keep, F.posexplode(zipped).alias("i", "v"))
    return exploded.select(
        "fetch_id",
        epoch_to_wall_clock(F.col("start_epoch") + F.col("i") * BUCKET_SECONDS).alias("timestamp"),
        *[null_nan(F.col(f"v.{a}").cast("double")).alias(o) for a, o in zip(ARRAYS, SERIES_COLS)],
        *keep,
    )


def weather_series(responses: DataFrame) -> DataFrame:
    """Merged 15-minute outdoor series per coordinate; the latest fetch wins.

    Overlapping fetches are resolved with one aggregation keyed by
    ``(latitude, longitude, timestamp)``: the value of the fetch with the
    greatest ``(fetched_at, fetch_id)``.  Partial aggregation runs before
    the shuffle, so repeated fetches of a busy coordinate do not pile up.
    """
    rows = weather_rows(responses, keep=("latitude", "longitude", "fetched_at"))
    payload = F.struct(*[F.col(c) for c in SERIES_COLS], F.col("fetch_id"))
    winner = F.max_by(payload, F.struct("fetched_at", "fetch_id")).alias("w")
    return (rows.groupBy("latitude", "longitude", "timestamp").agg(winner)
            .select("latitude", "longitude", "timestamp",
                    *[F.col(f"w.{c}").alias(c) for c in SERIES_COLS], F.col("w.fetch_id").alias("fetch_id")))


def site_coordinates(sites: DataFrame) -> DataFrame:
    return sites.select("site_id", "latitude", "longitude")


def site_weather(sites: DataFrame, series: DataFrame) -> DataFrame:
    """Outdoor series per site, matched on exactly equal coordinates."""
    return (site_coordinates(sites).join(series, ["latitude", "longitude"])
            .select("site_id", "timestamp", *SERIES_COLS))


def weather_locations(sites: DataFrame) -> DataFrame:
    """Distinct coordinates to fetch, with how many sites sit there."""
    return (sites.groupBy("latitude", "longitude")
            .agg(F.count(F.lit(1)).alias("n_sites"), F.min("site_id").alias("first_site_id")))


def merge_series(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert: incoming rows replace stored rows of the same coordinate and time."""
    key = ["latitude", "longitude", "timestamp"]
    kept = stored.join(incoming.select(*key), key, "left_anti")
    return kept.unionByName(incoming.select(*stored.columns))


def forecast_weather_error(responses: DataFrame, settle_hours: int = 6) -> DataFrame:
    """Error of past weather forecasts against later observations, by lead hour.

    Forecast points are grid points after their fetch time.  The observed
    value of a coordinate and time comes from the latest valid fetch made
    at least ``settle_hours`` after that time.
    """
    rows = weather_rows(responses, keep=("latitude", "longitude", "fetched_at"))
    key = ["latitude", "longitude", "timestamp"]
    settle = F.make_dt_interval(F.lit(0), F.lit(settle_hours), F.lit(0), F.lit(0))
    observed = (rows.filter(F.col("fetched_at").cast("timestamp_ntz") >= F.col("timestamp") + settle)
                .groupBy(*key)
                .agg(F.max_by(F.col("outdoor_temp"), F.struct("fetched_at", "fetch_id")).alias("observed_temp")))
    fc = rows.filter(F.col("timestamp") > F.col("fetched_at").cast("timestamp_ntz"))
    pairs = fc.join(observed, key).filter(F.col("outdoor_temp").isNotNull() & F.col("observed_temp").isNotNull())
    lead_s = F.unix_micros(F.col("timestamp").cast("timestamp")) - F.unix_micros(F.col("fetched_at"))
    return (pairs.withColumn("lead_hours", F.floor(lead_s / F.lit(3_600_000_000)).cast("int"))
            .groupBy("lead_hours")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg(F.abs(F.col("outdoor_temp") - F.col("observed_temp"))).alias("mae_temp")))
