"""The modelling frame: indoor pair, same-time weather, fills, humidity, lags.

Per site and 15-minute bucket: how much water is in the air inside and
outside, what the room was like four readings ago and what it is like
four readings later.  Everything is one lazy plan; ordered steps use the
segment-parallel helpers of ``operators.series``.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from hygrocast.functions.psychro import absolute_humidity
from hygrocast.functions.timecols import BUCKET_SECONDS, utc_literal
from hygrocast.operators import series
from hygrocast.operators.sensors import indoor_pair
from hygrocast.operators.weather import SERIES_COLS, site_coordinates
from hygrocast.sources.tables import null_nan

log = logging.getLogger(__name__)

VALUE_COLS = ("indoor_temp", "indoor_hum", *SERIES_COLS)
HORIZON_ROWS = 4
FEATURE_COLS = ("indoor_temp", "indoor_abs_humidity", "outdoor_temp", "outdoor_abs_humidity",
                "solar_radiation", "indoor_temp_lag_1h", "indoor_hum_lag_1h")
MATRIX_COLS = ("indoor_temp", "indoor_hum", *SERIES_COLS, "indoor_abs_humidity", "outdoor_abs_humidity",
               "indoor_temp_lag_1h", "indoor_hum_lag_1h", "target_temp_1h", "target_hum_1h")
REQUIRED = ("indoor_temp", "target_temp_1h", "indoor_temp_lag_1h", "outdoor_temp")
# What a row needs to be scored: its target lies in the future.
REQUIRED_INPUTS = tuple(c for c in REQUIRED if not c.startswith("target_"))


def join_weather(indoor: DataFrame, sites: DataFrame, series_df: DataFrame,
                 keys: Sequence[str] = ("site_id",)) -> DataFrame:
    """Inner join of indoor buckets with the site's same-time outdoor series.

    The series is keyed by coordinate, so it is joined through the site's
    coordinates rather than copied once per site.
    """
    coords = site_coordinates(sites)
    return (indoor.join(coords, "site_id")
            .join(series_df.select("latitude", "longitude", "timestamp", *SERIES_COLS),
                  ["latitude", "longitude", "timestamp"])
            .select(*keys, "timestamp", "indoor_temp", "indoor_hum", *SERIES_COLS))


def add_humidity(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "indoor_abs_humidity": absolute_humidity("indoor_temp", "indoor_hum"),
        "outdoor_abs_humidity": absolute_humidity("outdoor_temp", "outdoor_humidity"),
    })


def features_from_joined(joined: DataFrame, keys: Sequence[str] = ("site_id",),
                         drop_incomplete: bool = True, chunk_rows: int = 8192) -> DataFrame:
    """Fill, humidity, lags, targets and the drop rule on joined rows."""
    keys = list(keys)
    clean = joined.withColumns({c: null_nan(F.col(c).cast("double")) for c in VALUE_COLS})
    filled = series.fill_and_position(clean, keys, "timestamp", VALUE_COLS, position=True)
    with_ah = add_humidity(filled)
    shifted = series.add_row_offsets(with_ah, keys, [
        ("indoor_temp_lag_1h", "indoor_temp", HORIZON_ROWS),
        ("indoor_hum_lag_1h", "indoor_hum", HORIZON_ROWS),
        ("target_temp_1h", "indoor_temp", -HORIZON_ROWS),
        ("target_hum_1h", "indoor_abs_humidity", -HORIZON_ROWS),
    ], chunk_rows=chunk_rows)
    out = shifted.select(*keys, "timestamp", *[F.col(c).cast("double").alias(c) for c in MATRIX_COLS])
    if drop_incomplete:
        out = out.dropna(subset=list(REQUIRED))
    return out


def feature_matrix(mart: DataFrame, sites: DataFrame, series_df: DataFrame,
                   selection: DataFrame) -> DataFrame:
    """Per site and bucket, the training frame of the one-hour forecast."""
    return features_from_joined(join_weather(indoor_pair(mart, selection), sites, series_df))


def observed(df: DataFrame, name: str, sink: dict) -> DataFrame:
    """Count rows of ``df`` as it flows, without an extra job.

    The count lands in ``sink[name]`` (an ``Observation``) once an action
    over a plan containing ``df`` has run.
    """
    sink[name] = Observation(name)
    return df.observe(sink[name], F.count(F.lit(1)).alias("rows"))


def log_observed(sink: dict, **extra) -> dict:
    """Log and return the observed stage counts."""
    counts = {k: v.get.get("rows") for k, v in sink.items()}
    counts.update(extra)
    log.info("stage row counts: %s", counts)
    return counts


def regular_grid(joined: DataFrame, site_weather_df: DataFrame,
                 keys: Sequence[str] = ("site_id",)) -> DataFrame:
    """Place joined rows on every 15-minute step between each site's first and last row.

    Missing steps become rows with null indoor values; their weather
    comes from the site's outdoor series when present.  The grid of a
    site is generated per day, so a long span never sits in one row.
    """
    keys = list(keys)
    span = joined.groupBy(*keys).agg(F.min("timestamp").alias("t0"), F.max("timestamp").alias("t1"))
    day = F.lit(86_400)
    t0 = F.unix_seconds(F.col("t0").cast("timestamp"))
    t1 = F.unix_seconds(F.col("t1").cast("timestamp"))
    days = span.select(*keys, t0.alias("s0"), t1.alias("s1"),
                       F.explode(F.sequence(F.floor(t0 / day), F.floor(t1 / day))).alias("d"))
    lo = F.greatest(F.col("s0"), F.col("d") * day)
    hi = F.least(F.col("s1"), F.col("d") * day + day - 1)
    first_step = lo + F.pmod(F.col("s0") - lo, F.lit(BUCKET_SECONDS))
    steps = F.when(hi >= first_step, F.sequence(first_step, hi, F.lit(BUCKET_SECONDS)))
    grid = days.select(*keys, F.explode(steps).alias("s")).select(
        *keys, F.timestamp_seconds("s").cast("timestamp_ntz").alias("timestamp"))
    indoor = joined.select(*keys, "timestamp", "indoor_temp", "indoor_hum")
    weather = site_weather_df.select(*keys, "timestamp", *SERIES_COLS)
    return (grid.join(indoor, [*keys, "timestamp"], "left")
            .join(weather, [*keys, "timestamp"], "left")
            .select(*keys, "timestamp", "indoor_temp", "indoor_hum", *SERIES_COLS))


def chronological_split(matrix: DataFrame, keys: Sequence[str] = ("site_id",), train_share: float = 0.8,
                        gap: int = 0) -> DataFrame:
    """Label each row 'train' (first floor(share * n) rows of its site) or 'test'.

    The first ``gap`` test rows are dropped so that targets of the last
    training rows do not reach into the test period.
    """
    keys = list(keys)
    pos = series.with_position(matrix, keys, "timestamp")
    n_train = F.floor(F.col(series.COUNT) * F.lit(train_share))
    labelled = pos.withColumn("split", F.when(F.col(series.POS) < n_train, "train").otherwise("test"))
    if gap:
        labelled = labelled.filter((F.col(series.POS) < n_train) | (F.col(series.POS) >= n_train + gap))
    return labelled.drop(series.POS, series.COUNT)


def stage_counts(mart: DataFrame, wide: DataFrame, joined: DataFrame, matrix: DataFrame) -> DataFrame:
    """Rows per site at each stage; sites of the mart with no rows get 0."""
    sites = mart.select("site_id").distinct()
    per = [mart.groupBy("site_id").count().withColumn("stage", F.lit("mart")),
           wide.groupBy("site_id").count().withColumn("stage", F.lit("wide")),
           joined.groupBy("site_id").count().withColumn("stage", F.lit("joined")),
           matrix.groupBy("site_id").count().withColumn("stage", F.lit("features"))]
    counts = per[0]
    for p in per[1:]:
        counts = counts.unionByName(p)
    stages = F.array(*[F.lit(s) for s in ("mart", "wide", "joined", "features")])
    grid = sites.select("site_id", F.explode(stages).alias("stage"))
    return (grid.join(counts, ["site_id", "stage"], "left")
            .select("site_id", "stage", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("rows")))


def latest_per_key(df: DataFrame, keys: Sequence[str], ts: str = "timestamp") -> DataFrame:
    """The last row of every series (one aggregation, no global window)."""
    cols = [c for c in df.columns if c not in keys]
    last = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(ts)).alias("_last")
    return df.groupBy(*keys).agg(last).select(*keys, *[F.col(f"_last.{c}").alias(c) for c in cols])


def window_of_days(mart: DataFrame, as_of, days: int) -> DataFrame:
    """Mart rows strictly after ``as_of - days`` (no upper bound)."""
    lower = utc_literal(as_of) - F.make_dt_interval(F.lit(days))
    return mart.filter(F.col("bucket_15min") > lower)


def room_pairs(mart: DataFrame, sensors: DataFrame) -> DataFrame:
    """Rooms with exactly one temperature and one humidity sensor in the mart.

    Mart names are matched to registry rows of the same site (case
    ignored) whose kind is temperature or humidity and whose room is set.
    """
    reg = (sensors.filter(F.col("kind").isin("temperature", "humidity") & F.col("room").isNotNull()
                          & F.col("clean_sensor_name").isNotNull())
           .select("site_id", F.lower("clean_sensor_name").alias("_name"), "room", "kind"))
    names = mart.select("site_id", "clean_sensor_name").distinct()
    matched = (names.withColumn("_name", F.lower("clean_sensor_name")).join(reg, ["site_id", "_name"])
               .select("site_id", "room", "kind", "clean_sensor_name").distinct())
    per_room = (matched.groupBy("site_id", "room")
                .agg(F.count(F.when(F.col("kind") == "temperature", 1)).alias("_nt"),
                     F.count(F.when(F.col("kind") == "humidity", 1)).alias("_nh"),
                     F.max(F.when(F.col("kind") == "temperature", F.col("clean_sensor_name"))).alias("temp_sensor"),
                     F.max(F.when(F.col("kind") == "humidity", F.col("clean_sensor_name"))).alias("hum_sensor")))
    return per_room.filter((F.col("_nt") == 1) & (F.col("_nh") == 1)).drop("_nt", "_nh")


def room_indoor(mart: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per room, every bucket in which either sensor of its pair reported."""
    t = pairs.select("site_id", "room", F.col("temp_sensor").alias("clean_sensor_name"), F.lit("t").alias("_role"))
    h = pairs.select("site_id", "room", F.col("hum_sensor").alias("clean_sensor_name"), F.lit("h").alias("_role"))
    m = mart.join(t.unionByName(h), ["site_id", "clean_sensor_name"])
    return (m.groupBy("site_id", "room", "bucket_15min")
            .agg(F.max(F.when(F.col("_role") == "t", F.col("avg_value"))).alias("indoor_temp"),
                 F.max(F.when(F.col("_role") == "h", F.col("avg_value"))).alias("indoor_hum"))
            .select("site_id", "room", F.col("bucket_15min").cast("timestamp_ntz").alias("timestamp"),
                    "indoor_temp", "indoor_hum"))


def room_feature_matrix(mart: DataFrame, sensors: DataFrame, sites: DataFrame, series_df: DataFrame,
                        drop_incomplete: bool = True) -> DataFrame:
    """The feature matrix per (site, room) pair instead of per site."""
    keys = ["site_id", "room"]
    indoor = room_indoor(mart, room_pairs(mart, sensors))
    joined = join_weather(indoor, sites, series_df, keys=keys)
    return features_from_joined(joined, keys=keys, drop_incomplete=drop_incomplete)
