import datetime as dt
import random

import pandas as pd
from pyspark.sql import functions as F

from hygrocast.jobs import features
from hygrocast.operators import series
from hygrocast.plans import features as fx

T0 = dt.datetime(2024, 1, 1)


def _ts(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def test_fill_lag_lead_across_a_gap(spark):
    # The 01:15 bucket is missing; offsets count rows, so the 01:00 target is 75 minutes ahead.
    rows = [(0, None), (15, 20.0), (30, None), (45, 20.5), (60, 21.0), (90, 21.5), (105, None),
            (120, 22.0), (135, 22.5), (150, 23.0)]
    df = spark.createDataFrame([(1, _ts(m), v) for m, v in rows], "site_id long, timestamp timestamp_ntz, v double")
    filled = series.fill_and_position(df, ["site_id"], "timestamp", ["v"], position=True)
    out = series.add_row_offsets(filled, ["site_id"], [("lag4", "v", 4), ("lead4", "v", -4)], chunk_rows=5)
    got = {r.timestamp: (r.v, r.lag4, r.lead4) for r in out.collect()}
    expect = {0: (20.0, None, 21.0), 15: (20.0, None, 21.5), 30: (20.0, None, 21.5), 45: (20.5, None, 22.0),
              60: (21.0, 20.0, 22.5), 90: (21.5, 20.0, 23.0), 105: (21.5, 20.0, None), 120: (22.0, 20.5, None),
              135: (22.5, 21.0, None), 150: (23.0, 21.5, None)}
    assert got == {_ts(m): e for m, e in expect.items()}


def _brute(pdf, keys, cols, offsets):
    out = []
    for _, g in pdf.sort_values([*keys, "ts"]).groupby(keys, sort=False):
        g = g.copy()
        for c in cols:
            g[c] = g[c].ffill().bfill()
        for name, c, off in offsets:
            g[name] = g[c].shift(off)
        g["pos"] = range(len(g))
        out.append(g)
    return pd.concat(out)


def test_segmented_matches_single_window(spark):
    rnd = random.Random(7)
    rows = []
    for key in range(4):
        n = rnd.randint(1, 120)
        minutes = sorted(rnd.sample(range(0, 60 * 24 * 6, 15), n))
        for m in minutes:
            a = rnd.choice([None, None, round(rnd.uniform(0, 30), 2)])
            b = None if key == 3 else rnd.choice([None, round(rnd.uniform(0, 30), 2)])
            rows.append((key % 3, key, _ts(m), a, b))
    pdf = pd.DataFrame(rows, columns=["k1", "k2", "ts", "a", "b"])
    df = spark.createDataFrame(pdf, "k1 long, k2 long, ts timestamp_ntz, a double, b double")
    keys = ["k1", "k2"]
    offsets = [("a_lag", "a", 4), ("a_lead", "a", -4), ("b_lag1", "b", 1)]
    # Short segments and chunks force carries and halos across many boundaries.
    filled = series.fill_and_position(df, keys, "ts", ["a", "b"], position=True, segment_seconds=3 * 3600)
    got = series.add_row_offsets(filled, keys, offsets, chunk_rows=7).toPandas()
    ref = _brute(pdf, keys, ["a", "b"], offsets)
    merged = ref.merge(got, on=[*keys, "ts"], suffixes=("_r", "_g"))
    assert len(merged) == len(ref) == len(got)
    for c in ["a", "b", "a_lag", "a_lead", "b_lag1"]:
        r, g = merged[f"{c}_r"], merged[f"{c}_g"]
        assert ((r.isna() & g.isna()) | (r == g)).all(), c
    assert (merged["pos"] == merged[series.POS]).all()


def test_fill_is_idempotent_and_keeps_values(spark):
    df = spark.createDataFrame([(1, _ts(15 * i), v) for i, v in enumerate([None, 1.0, None, None, 2.0, None])],
                               "site_id long, timestamp timestamp_ntz, v double")
    once = series.forward_backward_fill(df, ["site_id"], "timestamp", ["v"])
    twice = series.forward_backward_fill(once, ["site_id"], "timestamp", ["v"])
    a = sorted(once.collect())
    assert a == sorted(twice.collect())
    assert [r.v for r in sorted(a, key=lambda r: r.timestamp)] == [1.0, 1.0, 1.0, 1.0, 2.0, 2.0]


def test_all_null_column_stays_null(spark):
    df = spark.createDataFrame([(1, _ts(15 * i), None) for i in range(5)], "site_id long, timestamp timestamp_ntz, v double")
    assert all(r.v is None for r in series.forward_backward_fill(df, ["site_id"], "timestamp", ["v"]).collect())


def test_add_previous_crosses_empty_segments(spark):
    mins = [0, 10, 2000, 2001, 9000]
    df = spark.createDataFrame([("s", _ts(m)) for m in mins], "sensor string, t timestamp_ntz")
    out = series.add_previous(df, ["sensor"], "t", ["t"], segment_seconds=3600).orderBy("t").collect()
    assert [r.prev_t for r in out] == [None] + [_ts(m) for m in mins[:-1]]


def test_chronological_split_sizes(spark):
    rows = []
    for site, n in [(1, 10), (2, 7), (3, 1)]:
        rows += [(site, _ts(15 * i)) for i in range(n)]
    df = spark.createDataFrame(rows, "site_id long, timestamp timestamp_ntz")
    out = fx.chronological_split(df).groupBy("site_id", "split").count().collect()
    got = {(r.site_id, r.split): r["count"] for r in out}
    assert got == {(1, "train"): 8, (1, "test"): 2, (2, "train"): 5, (2, "test"): 2, (3, "test"): 1}
    gapped = fx.chronological_split(df, gap=1).groupBy("site_id", "split").count().collect()
    assert {(r.site_id, r.split): r["count"] for r in gapped}[(1, "test")] == 1
    first_test = fx.chronological_split(df).filter((F.col("site_id") == 1) & (F.col("split") == "test"))
    assert first_test.agg(F.min("timestamp")).first()[0] == _ts(15 * 8)


def test_wide_frames_are_filled_like_single_columns(spark):
    rnd = random.Random(11)
    rows = []
    for key in (1, 2, 3):
        for day in rnd.sample(range(40), 12):
            for minute in (0, 15, 600):
                cells = [rnd.choice([None, None, None, float("nan"), rnd.random()]) for _ in range(4)]
                rows.append((key, _ts(day * 1440 + minute), *cells, None))
    cols = list("abcde")
    df = spark.createDataFrame(rows, "site long, ts timestamp_ntz, " + ", ".join(f"{c} double" for c in cols))
    wanted = sorted(map(str, series.forward_backward_fill(df, ["site"], "ts", cols).collect()))
    for days in (1, 3, 30):
        assert sorted(map(str, series.fill_wide(df, ["site"], "ts", cols, days * series.DAY_SECONDS).collect())) == wanted


def test_wide_frames_are_not_filled_column_by_column(spark):
    df = spark.range(3).select("id", F.current_timestamp().cast("timestamp_ntz").alias("timestamp"), *[F.lit(1.0).alias(f"sensor {k}") for k in range(40)])
    plan = features.filled_sensors(df)._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan and "Aggregate" not in plan
