import datetime as dt

from pyspark.sql import functions as F

from hygrocast.jobs import weather
from hygrocast.operators import weather as wx
from hygrocast.sources.tables import read_table
from hygrocast.sources.weather_fetch import answers_of_runs, fetch_weather

START = int(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc).timestamp())


def fake_fetch(lat, lon, past_days, forecast_days):
    # Made-up responses for the test: a one-hour grid, and no answer for one coordinate.
    if lat > 60:
        return None
    return {"start_epoch": START, "end_epoch": START + 3600, "temperature_2m": [lat, lat + 1, lat + 2, lat + 3],
            "relative_humidity_2m": [50.0] * 4, "direct_radiation": [0.0] * 4}


def test_fetch_per_distinct_coordinate(spark):
    sites = spark.createDataFrame([(1, 50.0, 6.0), (2, 50.0, 6.0), (3, 51.0, 7.0), (4, 70.0, 7.0)],
                                  "site_id long, latitude double, longitude double")
    resp = fetch_weather(sites, fake_fetch).cache()
    assert resp.count() == 2
    assert resp.select("fetch_id").distinct().count() == 2
    series = wx.weather_series(resp)
    assert series.count() == 8
    assert series.filter(F.col("latitude") == 51.0).agg(F.max("outdoor_temp")).first()[0] == 54.0


def test_failing_fetch_is_repeated_and_stops_no_other(spark):
    def flaky(lat, lon, past_days, forecast_days):
        # Made up for the test: one coordinate answers at the third try, the other never.
        flaky.tries = getattr(flaky, "tries", 0) + 1
        if lat > 60 or flaky.tries < 3:
            raise TimeoutError("no answer")
        return fake_fetch(lat, lon, past_days, forecast_days)

    places = spark.createDataFrame([(50.0, 6.0), (70.0, 6.0)], "latitude double, longitude double")
    assert [r.latitude for r in fetch_weather(places, flaky, pause=0).collect()] == [50.0]


def test_refresh_equals_the_series_over_stored_and_latest_responses(spark, mid_dir):
    made = {(r.latitude, r.longitude): r for r in weather.weather_refresh(spark, mid_dir).collect()}
    resp = read_table(spark, mid_dir, "weather_responses").select(
        "latitude", "longitude", "fetched_at", "fetch_id", wx.is_valid_fetch().alias("valid")).collect()
    cut = max(r.fetched_at for r in resp) - dt.timedelta(hours=3)
    sites = read_table(spark, mid_dir, "sites").select("latitude", "longitude").distinct().collect()
    assert set(made) == {tuple(s) for s in sites}
    used = [r.fetch_id for r in resp if r.fetched_at < cut]
    for place, row in made.items():
        late = [r for r in resp if (r.latitude, r.longitude) == place and r.fetched_at >= cut]
        last = max(late, key=lambda r: (r.fetched_at, r.fetch_id), default=None)
        assert row.fetch_id == (last.fetch_id if last else None)
        assert row.status == ("failed" if not last else "merged" if last.valid else "invalid")
        used += [last.fetch_id] if last else []
    series = wx.weather_series(read_table(spark, mid_dir, "weather_responses").filter(F.col("fetch_id").isin(used)))
    rows = {(r.latitude, r.longitude): (r.n, r.last) for r in series.groupBy("latitude", "longitude").agg(
        F.count("*").alias("n"), F.max("timestamp").alias("last")).collect()}
    assert {p: (r.n_rows, r.last_timestamp) for p, r in made.items()} == {p: rows.get(p, (0, None)) for p in made}


def test_refresh_asks_the_given_service(spark, small_dir):
    made = weather.weather_refresh(spark, small_dir, fetch=fake_fetch, cut=dt.datetime(1970, 1, 1)).collect()
    assert made and {(r.status, r.n_rows) for r in made} <= {("merged", 4), ("failed", 0)}


def test_malformed_answers_fail_alone(spark):
    # Made-up answers with a part missing, null or of the wrong kind, by coordinate.
    broken = {1.0: {"start_epoch": None}, 2.0: {"temperature_2m": None}, 3.0: {"relative_humidity_2m": ["damp"]}, 4.0: {}, 5.0: {"direct_radiation": [None] * 4}}

    def fetch(lat, lon, past_days, forecast_days):
        whole = fake_fetch(lat, lon, past_days, forecast_days)
        return [1] if lat == 6 else {k: v for k, v in (whole | broken.get(lat, {})).items() if lat != 4 or k != "end_epoch"}

    places = spark.createDataFrame([(float(k), 6.0) for k in range(8)], "latitude double, longitude double")
    assert sorted(r.latitude for r in fetch_weather(places, fetch, retries=1, pause=0).collect()) == [0.0, 5.0, 7.0]


def test_many_locations_use_many_tasks(spark):
    places = spark.range(400).selectExpr("id / 10 latitude", "1D longitude")
    made = fetch_weather(places.repartition(8), fake_fetch)
    assert made.select(F.spark_partition_id()).distinct().count() > 30
    assert made.count() == 400


def test_answers_are_reused_for_an_hour(spark, mid_dir, scratch):
    made = {(r.run_time, r.latitude, r.longitude): (r.source, r.fetch_id) for r in weather.weather_answer_reuse(spark, mid_dir, answers_path=scratch + "/a").collect()}
    resp = read_table(spark, mid_dir, "weather_responses").select("latitude", "longitude", "fetched_at", "fetch_id").collect()
    places = {tuple(r) for r in read_table(spark, mid_dir, "sites").select("latitude", "longitude").collect()}
    end = max(r.fetched_at for r in resp)
    runs = [end - dt.timedelta(minutes=15 * k) for k in range(24, -1, -1)]
    expected = {}
    for place in places:
        held = None
        for at in runs:
            if held and at - held[0] < dt.timedelta(hours=1):
                expected[at, *place] = ("reused", held[1])
                continue
            known = [(r.fetched_at, r.fetch_id) for r in resp if (r.latitude, r.longitude) == place and r.fetched_at <= at]
            held = (at, max(known)[1]) if known else held
            expected[at, *place] = ("asked", held[1]) if known else ("failed", None)
    assert made == expected
    # A later call finds what this one stored.
    soon = weather.weather_answer_reuse(spark, mid_dir, [end + dt.timedelta(minutes=1)], scratch + "/a").collect()
    fresh = {p[1:] for p, (source, _) in made.items() if source == "asked" and end - p[0] < dt.timedelta(minutes=59)}
    assert fresh and {(r.latitude, r.longitude) for r in soon if r.source == "reused"} == fresh


def test_a_failed_request_is_asked_again_by_the_next_run(spark):
    def ask(place, at):
        # Made up for the test: the service answers from noon on.
        if at.hour < 12:
            raise TimeoutError("no answer")
        return 2**60 + at.hour

    places = spark.createDataFrame([(1.0, 1.0, None, None), (2.0, 1.0, dt.datetime(2026, 1, 1, 10, 30), 2**60 + 7)],
                                   "latitude double, longitude double, received_at timestamp, fetch_id long")
    runs = [dt.datetime(2026, 1, 1, h, m) for h in (11, 12) for m in (0, 30)]
    made = {(r.latitude, r.run_time.hour, r.run_time.minute): (r.source, r.fetch_id) for r in answers_of_runs(places, runs, ask, retries=1, pause=0).collect()}
    later = {(12, 0): ("asked", 2**60 + 12), (12, 30): ("reused", 2**60 + 12)}
    assert made == {(1.0, *k): v for k, v in ({(11, 0): ("failed", None), (11, 30): ("failed", None)} | later).items()} | {
        (2.0, *k): v for k, v in ({(11, 0): ("reused", 2**60 + 7), (11, 30): ("failed", None)} | later).items()}
