"""Replays, stored-table layouts, time zones and unusual names."""

import datetime as dt
import os
import shutil
import subprocess
import sys

from pyspark.sql import functions as F

from hygrocast.functions.timecols import utc_literal
from hygrocast.jobs import features, ingest, models, streams
from hygrocast.operators.sensors import pivot_sensors, select_by_kind
from hygrocast.sources.tables import read_table

NOW = dt.datetime(2024, 3, 1, 12)


def _rows(df):
    return sorted(map(str, df.collect()))


def test_streams_read_tables_stored_as_folders(spark, small_dir, scratch):
    for name in os.listdir(small_dir):
        shutil.copyfile(f"{small_dir}/{name}", f"{scratch}/{name}.part") if name.startswith(("raw_", "sensor_data")) else os.symlink(
            f"{small_dir}/{name}", f"{scratch}/{name}")
    for table in ("raw_sensor_events", "sensor_data"):
        os.makedirs(f"{scratch}/{table}.parquet")
        os.rename(f"{scratch}/{table}.parquet.part", f"{scratch}/{table}.parquet/part-0.parquet")
    for job in (streams.stream_ingest, streams.stream_room_means, streams.stream_sensor_state):
        assert _rows(job(spark, scratch, now=NOW)) == _rows(job(spark, small_dir, now=NOW))


def test_rerun_of_a_backfill_adds_nothing(spark, small_dir, scratch):
    paths = {"landed_path": f"{scratch}/landed", "quarantine_path": f"{scratch}/rejects"}
    first = _rows(ingest.batch_ingest(spark, small_dir, NOW, **paths))
    rejects = spark.read.parquet(paths["quarantine_path"]).count()
    assert _rows(ingest.batch_ingest(spark, small_dir, NOW, **paths)) == first
    assert spark.read.parquet(paths["quarantine_path"]).count() == rejects > 0


def test_topic_with_rejects_only(spark, scratch):
    # A made-up broken message.
    spark.createDataFrame([(0, 1, "k", "{broken", NOW)], "kafka_partition int, kafka_offset long, kafka_key string, value string, "
                          "kafka_timestamp timestamp").write.parquet(f"{scratch}/raw_sensor_events.parquet")
    assert ingest.batch_ingest(spark, scratch, NOW).count() == 0


def test_moments_are_utc_in_any_process_zone():
    code = ("import datetime as dt; from hygrocast.session import build_session; from hygrocast.functions.timecols import utc_literal; "
            "s = build_session(master='local[1]'); "
            "print('AT', s.range(1).select(utc_literal(dt.datetime(2024, 3, 1, 12)).cast('string')).first()[0])")
    out = subprocess.run([sys.executable, "-c", code], env=os.environ | {"TZ": "Europe/Berlin"}, capture_output=True, text=True, timeout=300)
    assert "AT 2024-03-01 12:00:00" in out.stdout


def test_sensor_names_with_dots_and_other_case(spark):
    rows = [(1, NOW, "keller_temperatur", 1.0), (2, NOW, "Keller_Temperatur", 2.0), (2, NOW + dt.timedelta(minutes=15), "bad.feuchte", 3.0)]
    mart = spark.createDataFrame(rows, "site_id long, bucket_15min timestamp, clean_sensor_name string, avg_value double")
    filled = features.filled_sensors(pivot_sensors(mart))
    assert filled.columns == ["site_id", "timestamp", "Keller_Temperatur_2", "bad.feuchte", "keller_temperatur"]
    assert sorted(tuple(r)[:1] + tuple(r)[2:] for r in filled.collect()) == [(1, None, None, 1.0), (2, 2.0, 3.0, None), (2, 2.0, 3.0, None)]


def _mixed_case_mart(spark, folder):
    """A stored mart whose homes spell one sensor name in different ways."""
    later = NOW + dt.timedelta(minutes=15)
    rows = [(1, NOW, "bad_temperatur", 1.0), (1, later, "timestamp", 4.0), (2, NOW, "Bad_Temperatur", 2.0), (3, NOW, "BAD_TEMPERATUR", 3.0),
            (3, later, "bad_temperatur_2", 5.0)]
    spark.createDataFrame(rows, "site_id long, bucket_15min timestamp, clean_sensor_name string, avg_value double").write.parquet(f"{folder}/climate_mart.parquet")
    return folder


def _stored(df, folder):
    df.write.parquet(f"{folder}/result")
    return {(r.site_id, r.timestamp.minute): {k: v for k, v in r.asDict().items() if v is not None and k not in ("site_id", "timestamp")}
            for r in df.sparkSession.read.parquet(f"{folder}/result").collect()}


def test_wide_mart_with_names_in_other_case_can_be_stored(spark, scratch):
    assert _stored(features.pivot_mart(spark, _mixed_case_mart(spark, scratch)), scratch) == {
        (1, 0): {"bad_temperatur": 1.0}, (1, 15): {"timestamp_2": 4.0}, (2, 0): {"Bad_Temperatur_3": 2.0},
        (3, 0): {"BAD_TEMPERATUR_4": 3.0}, (3, 15): {"bad_temperatur_2": 5.0}}


def test_filled_mart_with_names_in_other_case_can_be_stored(spark, scratch):
    assert _stored(features.filled_wide(spark, _mixed_case_mart(spark, scratch)), scratch) == {
        (1, 0): {"bad_temperatur": 1.0, "timestamp_2": 4.0}, (1, 15): {"bad_temperatur": 1.0, "timestamp_2": 4.0}, (2, 0): {"Bad_Temperatur_3": 2.0},
        (3, 0): {"BAD_TEMPERATUR_4": 3.0, "bad_temperatur_2": 5.0}, (3, 15): {"BAD_TEMPERATUR_4": 3.0, "bad_temperatur_2": 5.0}}


def test_recent_frame_with_names_in_other_case_can_be_stored(spark, scratch):
    stored = _stored(features.recent_frame(spark, _mixed_case_mart(spark, scratch)), scratch)
    assert {key: row.pop("latest_timestamp").minute for key, row in stored.items()} == {(1, 0): 15, (1, 15): 15, (2, 0): 0, (3, 0): 15, (3, 15): 15}
    assert stored[2, 0] == {"Bad_Temperatur_3": 2.0} and stored[3, 0] == {"BAD_TEMPERATUR_4": 3.0, "bad_temperatur_2": 5.0}


def test_recent_frame_is_not_filled_column_by_column(spark, small_dir):
    plan = features.recent_frame(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan and "max_by" not in plan


def test_recent_frame_gets_its_latest_times_without_a_join(spark, small_dir):
    frame = features.recent_frame(spark, small_dir)
    assert "Join" not in frame._jdf.queryExecution().optimizedPlan().toString()
    latest = {r.site_id: r.t for r in frame.groupBy("site_id").agg(F.max("timestamp").alias("t")).collect()}
    assert {(r.site_id, r.latest_timestamp) for r in frame.select("site_id", "latest_timestamp").distinct().collect()} == set(latest.items())


def test_latest_row_is_the_last_bucket_with_weather(spark, small_dir):
    last = {r.site_id: r.t for r in features.joined_weather(spark, small_dir).groupBy("site_id").agg(F.max("timestamp").alias("t")).collect()}
    assert {r.site_id: r.timestamp for r in features.latest_feature_row(spark, small_dir).collect()} == last


def test_every_test_row_is_scored(spark, small_dir):
    split = models._split(spark, small_dir)
    assert models.score_holdout(spark, small_dir).count() == split.filter("split = 'test'").count()


def test_refresh_reads_only_touched_days(spark, small_dir):
    rows = read_table(spark, small_dir, "sensor_data").filter(F.col("time") >= utc_literal(NOW))
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time" in rows._jdf.queryExecution().toString()


def test_sensor_pair_by_registry_kind(spark):
    later = NOW + dt.timedelta(days=1)
    mart = spark.createDataFrame(
        [(1, NOW, "bad_licht_farbtemperatur", 200.0), (1, later, "Bad_Temperatur", 21.0), (1, NOW, "flur_temperatur", 20.0),
         (1, later, "bad_feuchte", 60.0), (2, NOW, "keller_temperatur", 12.0), (2, NOW, "keller_luftfeuchtigkeit", 80.0), (3, NOW, "x", 1.0)],
        "site_id long, bucket_15min timestamp, clean_sensor_name string, avg_value double")
    sensors = spark.createDataFrame(
        [(1, "bad_licht_farbtemperatur", "color_temp", "bad"), (1, "bad_temperatur", "temperature", "bad"),
         (1, "flur_temperatur", "temperature", None), (1, "bad_feuchte", "humidity", "bad")],
        "site_id long, clean_sensor_name string, kind string, room string")
    assert sorted(tuple(r) for r in select_by_kind(mart, sensors).collect()) == [
        (1, "bad", "Bad_Temperatur", "bad_feuchte"), (2, None, "keller_temperatur", "keller_luftfeuchtigkeit")]
