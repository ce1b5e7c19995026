import datetime as dt
import math

from hygrocast.operators import weather as wx

SCHEMA = ("fetch_id long, latitude double, longitude double, fetched_at timestamp, past_days int, "
          "start_epoch long, end_epoch long, temperature_2m array<float>, relative_humidity_2m array<float>, "
          "direct_radiation array<float>")
E0 = int(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc).timestamp())


def _fetches(spark):
    nan = math.nan
    rows = [
        (1, 50.0, 6.0, dt.datetime(2024, 1, 1, 0, 0), 1, E0, E0 + 3600, [1.0, 2.0, nan, 4.0], [50.0] * 4, [0.0] * 4),
        (2, 50.0, 6.0, dt.datetime(2024, 1, 1, 0, 30), 1, E0 + 1800, E0 + 5400, [20.0, 30.0, 40.0, 50.0], [60.0] * 4, [1.0] * 4),
        (3, 50.0, 6.0, dt.datetime(2024, 1, 1, 2, 0), 1, E0, E0 + 3600, [9.0, 9.0], [9.0] * 4, [9.0] * 4),
        (4, 51.0, 7.0, dt.datetime(2024, 1, 1, 0, 0), 1, E0, E0, [], [], []),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_time_grid_excludes_end(spark):
    g = wx.time_grid(_fetches(spark)).filter("fetch_id = 1").orderBy("k").collect()
    assert [r.timestamp for r in g] == [dt.datetime(2024, 1, 1, 0, 15 * i) for i in range(4)]
    assert wx.time_grid(_fetches(spark)).filter("fetch_id = 4").count() == 0


def test_fetch_check_and_rows(spark):
    chk = {r.fetch_id: r for r in wx.fetch_check(_fetches(spark)).collect()}
    assert chk[1].valid and chk[1].nan_count == 1 and chk[1].grid_len == 4
    assert not chk[3].valid and chk[3].len_temp == 2
    rows = wx.weather_rows(_fetches(spark)).collect()
    assert {r.fetch_id for r in rows} == {1, 2, 4} - {4}
    nan_row = [r for r in rows if r.fetch_id == 1 and r.timestamp == dt.datetime(2024, 1, 1, 0, 30)][0]
    assert nan_row.outdoor_temp is None


def test_latest_fetch_wins_even_with_null(spark):
    s = {r.timestamp: r for r in wx.weather_series(_fetches(spark)).collect()}
    assert s[dt.datetime(2024, 1, 1, 0, 0)].outdoor_temp == 1.0
    assert s[dt.datetime(2024, 1, 1, 0, 30)].fetch_id == 2
    assert s[dt.datetime(2024, 1, 1, 0, 30)].outdoor_temp == 20.0
    assert s[dt.datetime(2024, 1, 1, 1, 15)].outdoor_temp == 50.0
    assert len(s) == 6


def test_upsert_equals_full_series(spark):
    f = _fetches(spark)
    early = wx.weather_series(f.filter("fetch_id = 1"))
    late = wx.weather_series(f.filter("fetch_id <> 1"))
    merged = wx.merge_series(early, late)
    again = wx.merge_series(merged, late)
    full = wx.weather_series(f)
    assert sorted(merged.collect()) == sorted(full.collect()) == sorted(again.collect())
