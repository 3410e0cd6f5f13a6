"""Relative humidity and dew point (Magnus formula) as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Magnus coefficients: g(x) = A * x / (B + x), x in degrees Celsius.
MAGNUS_A = 17.625
MAGNUS_B = 243.04


def magnus(x: Column) -> Column:
    return F.lit(MAGNUS_A) * x / (F.lit(MAGNUS_B) + x)


def relative_humidity(temp_c: Column, dewpoint_c: Column) -> Column:
    """100 * exp(g(Td)) / exp(g(T)), clamped to 0..100; null if an input is null."""
    raw = F.lit(100.0) * F.exp(magnus(dewpoint_c)) / F.exp(magnus(temp_c))
    clamped = F.least(F.lit(100.0), F.greatest(F.lit(0.0), raw))
    return F.when(temp_c.isNotNull() & dewpoint_c.isNotNull(), clamped)


def dew_point(temp_c: Column, rh: Column) -> Column:
    """243.04 * gamma / (17.625 - gamma), gamma = g(T) + ln(RH / 100); null if RH <= 0."""
    gamma = magnus(temp_c) + F.log(rh / F.lit(100.0))
    value = F.lit(MAGNUS_B) * gamma / (F.lit(MAGNUS_A) - gamma)
    return F.when(temp_c.isNotNull() & rh.isNotNull() & (rh > 0), value)
