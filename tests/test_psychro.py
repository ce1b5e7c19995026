import math

import pytest
from pyspark.sql import functions as F

from hygrocast.functions import psychro

# (T °C, RH %, Es hPa, E hPa, AH g/m3, dew point °C), computed from the Magnus formula.
CASES = [
    (20.0, 50.0, 23.369471, 11.684736, 8.637497, 9.270086),
    (0.0, 100.0, 6.112000, 6.112000, 4.848876, 0.000000),
    (-10.0, 80.0, 2.867696, 2.294157, 1.889203, -12.793798),
    (28.0, 70.0, 37.810033, 26.467023, 19.045007, 22.023998),
    (15.0, 75.0, 17.040495, 12.780371, 9.611336, 10.608061),
]


def test_magnus_table(spark):
    df = spark.createDataFrame([(t, rh) for t, rh, *_ in CASES], "t double, rh double")
    out = df.select(
        psychro.saturation_pressure("t").alias("es"), psychro.vapor_pressure("t", "rh").alias("e"),
        psychro.absolute_humidity("t", "rh").alias("ah"), psychro.dew_point("t", "rh").alias("dp"),
        psychro.relative_humidity_from_absolute("t", psychro.absolute_humidity("t", "rh")).alias("rh2"),
        "rh").collect()
    for row, (_, rh, es, e, ah, dp) in zip(out, CASES):
        assert row.es == pytest.approx(es, abs=1e-6)
        assert row.e == pytest.approx(e, abs=1e-6)
        assert row.ah == pytest.approx(ah, abs=1e-6)
        assert row.dp == pytest.approx(dp, abs=1e-6)
        assert row.rh2 == pytest.approx(rh, abs=1e-9)


def test_nulls_and_dry_air(spark):
    df = spark.createDataFrame([(20.0, 0.0), (None, 50.0), (20.0, None), (-5.0, -3.0)], "t double, rh double")
    out = df.select(psychro.absolute_humidity("t", "rh").alias("ah"), psychro.dew_point("t", "rh").alias("dp")).collect()
    assert out[0].ah == 0.0 and out[0].dp is None
    assert out[1].ah is None and out[1].dp is None
    assert out[2].ah is None and out[2].dp is None
    assert out[3].dp is None


def test_dew_point_equals_temperature_when_saturated(spark):
    temps = [-20.0, -3.5, 0.0, 7.25, 21.0, 35.0]
    df = spark.createDataFrame([(t,) for t in temps], "t double")
    out = df.select("t", psychro.dew_point("t", F.lit(100.0)).alias("dp")).collect()
    for r in out:
        assert math.isclose(r.dp, r.t, abs_tol=1e-9)
