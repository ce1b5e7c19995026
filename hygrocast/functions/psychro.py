"""Psychrometric column expressions (Magnus formula).

T is air temperature in °C, RH relative humidity in percent.  Every
function returns a ``Column``; a null input gives null, and divisions
use ``try_divide`` so a degenerate row never fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Magnus coefficients over water: Es = 6.112 * exp(17.67 * T / (243.5 + T)) hPa.
MAGNUS_E0_HPA = 6.112
MAGNUS_B = 17.67
MAGNUS_C_DEGC = 243.5
# Absolute humidity: AH = 216.7 * E / (273.15 + T) g/m3 with E in hPa.
AH_FACTOR = 216.7
KELVIN_OFFSET = 273.15


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lit(x: float) -> Column:
    return F.lit(float(x))


def saturation_pressure(t) -> Column:
    """Saturation vapour pressure over water, hPa."""
    t = _col(t)
    return _lit(MAGNUS_E0_HPA) * F.exp(F.try_divide(_lit(MAGNUS_B) * t, _lit(MAGNUS_C_DEGC) + t))


def vapor_pressure(t, rh) -> Column:
    """Actual vapour pressure, hPa; RH is not clamped."""
    return saturation_pressure(t) * (_col(rh) / _lit(100.0))


def absolute_humidity(t, rh) -> Column:
    """Water content of the air, g/m3."""
    t = _col(t)
    return _lit(AH_FACTOR) * F.try_divide(vapor_pressure(t, rh), _lit(KELVIN_OFFSET) + t)


def relative_humidity_from_absolute(t, ah) -> Column:
    """Invert ``absolute_humidity``: RH in percent from T and AH."""
    t = _col(t)
    return F.try_divide(_lit(100.0) * _col(ah) * (_lit(KELVIN_OFFSET) + t),
                        _lit(AH_FACTOR) * saturation_pressure(t))


def dew_point(t, rh) -> Column:
    """Dew point in °C by inverting the Magnus formula; null when RH <= 0."""
    t, rh = _col(t), _col(rh)
    g = F.log(rh / _lit(100.0)) + F.try_divide(_lit(MAGNUS_B) * t, _lit(MAGNUS_C_DEGC) + t)
    return F.when(rh > 0, F.try_divide(_lit(MAGNUS_C_DEGC) * g, _lit(MAGNUS_B) - g))
