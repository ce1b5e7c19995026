"""Choosing sensors and reshaping the long 15-minute mart.

The mart is long: one row per (site, bucket, sensor name).  Jobs pick a
temperature and a humidity sensor per site by a name keyword and pivot
only those two, so the plan never depends on how many distinct names
exist across all homes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hygrocast.functions.timecols import utc_wall_clock

NAME = "clean_sensor_name"


def first_seen(mart: DataFrame, keys: Sequence[str] = ("site_id",)) -> DataFrame:
    """Earliest bucket of every sensor name per key."""
    return mart.groupBy(*keys, NAME).agg(F.min("bucket_15min").alias("first_bucket"))


def pick_by_keyword(firsts: DataFrame, keyword: str, out: str,
                    keys: Sequence[str] = ("site_id",)) -> DataFrame:
    """Per key, the name containing ``keyword`` (any case) that appeared first.

    Ties on the first bucket go to the smaller name in byte order.
    """
    hit = firsts.filter(F.lower(F.col(NAME)).contains(keyword.lower()))
    return hit.groupBy(*keys).agg(F.min_by(NAME, F.struct("first_bucket", NAME)).alias(out))


def select_sensors(mart: DataFrame, temp_key: str = "temperatur", hum_key: str = "feuchtigkeit",
                   keys: Sequence[str] = ("site_id",)) -> DataFrame:
    """One row per site holding both a temperature and a humidity sensor name."""
    firsts = first_seen(mart, keys)
    return (pick_by_keyword(firsts, temp_key, "temp_sensor", keys)
            .join(pick_by_keyword(firsts, hum_key, "hum_sensor", keys), list(keys)))


def selection_report(mart: DataFrame, selection: DataFrame) -> DataFrame:
    """Sites of the mart that lack a temperature or a humidity sensor."""
    return mart.select("site_id").distinct().join(selection, "site_id", "left_anti")


def require_selection(selection: DataFrame) -> DataFrame:
    """Fail when no site has both sensors (nothing could be modelled)."""
    if selection.isEmpty():
        raise ValueError("no site has both a temperature and a humidity sensor")
    return selection


def _dup_guard(count_col, value_col, what: str):
    return F.when(count_col > 1, F.raise_error(F.lit(f"duplicate mart rows for one {what}"))).otherwise(value_col)


def select_by_kind(mart: DataFrame, sensors: DataFrame) -> DataFrame:
    """Per site, the temperature and humidity sensor that the registry names as such.

    Names are compared ignoring case.  Only where a site has no registered
    sensor of a kind do unregistered names with the kind's keyword count.
    A pair from one room comes first, then the sensor that began earliest.
    Returns ``site_id``, ``room`` (null unless shared), ``temp_sensor`` and
    ``hum_sensor``.
    """
    names = mart.groupBy("site_id", NAME).agg(F.min("bucket_15min").alias("since")).withColumn("key", F.lower(NAME))
    listed = sensors.filter(F.col("clean_sensor_name").isNotNull()).select(
        "site_id", F.lower("clean_sensor_name").alias("key"), "kind", "room")
    known = (names.join(listed.filter(F.col("kind").isin("temperature", "humidity")), ["site_id", "key"])
             .groupBy("site_id", "kind", NAME).agg(F.min("since").alias("since"), F.collect_set("room").alias("rooms")))
    named = F.array_compact(F.array(F.when(F.col("key").contains("temperatur"), "temperature"),
                                    F.when(F.col("key").contains("feuchtigkeit"), "humidity")))
    unknown = (names.join(listed, ["site_id", "key"], "left_anti")
               .select("site_id", F.explode(named).alias("kind"), NAME, "since", F.array().cast("array<string>").alias("rooms"))
               .join(known.select("site_id", "kind").distinct(), ["site_id", "kind"], "left_anti"))
    candidates = known.unionByName(unknown)

    def of(kind: str, prefix: str) -> DataFrame:
        return candidates.filter(F.col("kind") == kind).select(
            "site_id", F.col("since").alias(f"{prefix}_since"), F.col(NAME).alias(f"{prefix}_sensor"), F.col("rooms").alias(f"{prefix}_rooms"))

    pairs = of("temperature", "temp").join(of("humidity", "hum"), "site_id").withColumn(
        "room", F.array_min(F.array_intersect("temp_rooms", "hum_rooms")))
    first = F.min(F.struct(F.col("room").isNull().alias("apart"), "temp_since", "temp_sensor", "hum_since", "hum_sensor", "room")).alias("best")
    return pairs.groupBy("site_id").agg(first).select("site_id", "best.room", "best.temp_sensor", "best.hum_sensor")


def join_per_site(mart: DataFrame, per_site: DataFrame) -> DataFrame:
    """Join mart rows with one row per site, dealt by site and UTC day.

    Joined on the site alone, a home's whole history could land in one
    task.  The result keeps the ``day``: a grouping that names it needs no
    further shuffle.
    """
    day = F.to_date("bucket_15min")
    days = mart.select("site_id", day.alias("day")).distinct().join(per_site, "site_id")
    return mart.withColumn("day", day).join(days, ["site_id", "day"])


def indoor_pair(mart: DataFrame, selection: DataFrame) -> DataFrame:
    """Every bucket of each selected site, with the chosen pair as two columns.

    A bucket counts when any sensor of the site reported; the pair's
    columns are null where that sensor has no row.
    """
    m = join_per_site(mart, selection)
    is_t = F.col(NAME) == F.col("temp_sensor")
    is_h = F.col(NAME) == F.col("hum_sensor")
    agg = (m.groupBy("site_id", "day", "bucket_15min")
           .agg(F.max(F.when(is_t, F.col("avg_value"))).alias("indoor_temp"),
                F.count(F.when(is_t, 1)).alias("_nt"),
                F.max(F.when(is_h, F.col("avg_value"))).alias("indoor_hum"),
                F.count(F.when(is_h, 1)).alias("_nh")))
    return agg.select("site_id", utc_wall_clock("bucket_15min").alias("timestamp"),
                      _dup_guard(F.col("_nt"), F.col("indoor_temp"), "site, bucket and sensor").alias("indoor_temp"),
                      _dup_guard(F.col("_nh"), F.col("indoor_hum"), "site, bucket and sensor").alias("indoor_hum"))


def sensor_names(mart: DataFrame) -> list[str]:
    """Distinct sensor names, sorted (a bounded vocabulary, not data)."""
    return sorted(r[0] for r in mart.select(NAME).distinct().collect())


def column_names(names: Sequence[str], taken: Sequence[str] = ()) -> list[str]:
    """A column name for every sensor name, all different even when case is ignored, so that the frame can be stored.

    Of names that differ only in case, the last in byte order (the one in
    lower case, if any) stays as it is.  The others keep their spelling and
    get a number: ``Bad_Temperatur_2`` beside ``bad_temperatur``.
    """
    used = {t.lower() for t in taken} | {n.lower() for n in names}
    free = {n.lower() for n in names} - {t.lower() for t in taken}
    columns = {}
    for place in sorted(range(len(names)), key=lambda k: names[k], reverse=True):
        name, number = names[place], 2
        if name.lower() in free:
            free.remove(name.lower())
        else:
            while f"{name}_{number}".lower() in used:
                number += 1
            name = f"{name}_{number}"
            used.add(name.lower())
        columns[place] = name
    return [columns[k] for k in range(len(names))]


def pivot_sensors(mart: DataFrame, names: Sequence[str] | None = None,
                  keys: Sequence[str] = ("site_id",)) -> DataFrame:
    """Long to wide: one row per (key, bucket) in which any sensor reported.

    One double column per name (null where the sensor has no row), called
    as ``column_names`` says.  Two rows for one key, bucket and name raise
    an error.  Partitioning once by (key, bucket) serves both the duplicate
    check and the pivot.
    """
    keys = list(keys)
    if names is None:
        names = sensor_names(mart)
    # Columns go by their name's place in the list, as names may hold dots or differ only in case.
    place = F.array_position(F.array(*[F.lit(n) for n in names]), F.col(NAME)).cast("int")
    cells = (mart.withColumn("_place", place).repartition(*keys, "bucket_15min")
             .groupBy(*keys, "bucket_15min", "_place")
             .agg(F.count(F.lit(1)).alias("_n"), F.first("avg_value").alias("_v"))
             .withColumn("_v", _dup_guard(F.col("_n"), F.col("_v"), "key, bucket and sensor name")))
    wide = cells.groupBy(*keys, "bucket_15min").pivot("_place", list(range(1, len(names) + 1))).agg(F.first("_v"))
    return wide.select(*keys, utc_wall_clock("bucket_15min").alias("timestamp"),
                       *[F.col(f"`{k}`").cast("double").alias(c)
                         for k, c in enumerate(column_names(names, [*keys, "timestamp"]), 1)])
