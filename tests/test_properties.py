"""Properties of the modelling frame: homes are independent, order and partitioning do not matter."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hygrocast.plans import features as fx

T0 = dt.datetime(2024, 3, 1)
SCHEMA = ("site_id long, timestamp timestamp_ntz, indoor_temp double, indoor_hum double, "
          "outdoor_temp double, outdoor_humidity double, solar_radiation double")

value = st.one_of(st.none(), st.floats(min_value=-5, max_value=35, allow_nan=False))
series_strategy = st.lists(
    st.tuples(st.integers(min_value=0, max_value=2), st.integers(min_value=0, max_value=400), value, value, value),
    min_size=1, max_size=60)


def _rows(raw):
    seen, rows = set(), []
    for site, slot, t, h, o in raw:
        if (site, slot) in seen:
            continue
        seen.add((site, slot))
        rows.append((site, T0 + dt.timedelta(minutes=15 * slot), t, None if h is None else abs(h) * 2, o, 60.0, 100.0))
    return rows


def _result(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(series_strategy)
def test_sites_are_independent_and_partitioning_is_irrelevant(spark, raw):
    rows = _rows(raw)
    df = spark.createDataFrame(rows, SCHEMA)
    together = _result(fx.features_from_joined(df, chunk_rows=5))
    shuffled = _result(fx.features_from_joined(spark.createDataFrame(rows[::-1], SCHEMA).repartition(3), chunk_rows=5))
    assert together == shuffled
    alone = []
    for site in sorted({r[0] for r in rows}):
        part = spark.createDataFrame([r for r in rows if r[0] == site], SCHEMA)
        alone += _result(fx.features_from_joined(part, chunk_rows=5))
    assert together == sorted(alone, key=repr)
