"""Physical-plan checks: parallel windows, no Python in hot paths, pushed-down filters."""

import datetime as dt
import re

import pytest
from hygrocast.jobs import ingest as ij
from hygrocast.jobs import mart_reports as mr
from hygrocast.operators.sensors import indoor_pair
from hygrocast.plans import features as fx
from hygrocast.jobs import common


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_trailing_window_reaches_the_scan(spark, small_dir):
    mart = common.mart(spark, small_dir)
    kept = fx.window_of_days(mart, dt.datetime(2026, 7, 1), 30)
    plan = _plan(kept)
    assert "PushedFilters: [IsNotNull(bucket_15min), GreaterThan(bucket_15min" in plan


def test_reports_read_only_needed_columns(spark, small_dir):
    plan = _plan(mr.daily_room_climate(spark, small_dir))
    assert "ReadSchema: struct<site_id:bigint,bucket_15min:timestamp,clean_sensor_name:string,avg_value:decimal(12,4)>" in plan
    plan = _plan(ij.top_chatty_sensors(spark, small_dir))
    assert "ReadSchema: struct<time:timestamp,sensor_id:string>" in plan


def test_flagship_has_no_cross_join(spark, small_dir):
    mart = common.mart(spark, small_dir)
    joined = fx.join_weather(indoor_pair(mart, common.selection(spark, small_dir)),
                             common.sites(spark, small_dir), common.outdoor_series(spark, small_dir))
    plan = _plan(fx.features_from_joined(joined))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "SinglePartition" not in plan


def test_mart_rows_are_dealt_by_site_and_day(spark, small_dir):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(indoor_pair(common.mart(spark, small_dir), common.selection(spark, small_dir)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert re.search(r"SortMergeJoin \[site_id#\w+, day#\w+\]", plan)
    # The grouping by bucket uses the join's shuffle.
    assert not re.search(r"hashpartitioning\([^)]*bucket_15min", plan)
