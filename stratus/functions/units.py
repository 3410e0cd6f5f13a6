"""Unit conversions as column expressions.  Null in gives null out."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Conversion constants: mph per m/s, m/s per knot, mph per knot, hPa per inHg.
MPH_PER_MPS = 2.236936
MPS_PER_KNOT = 0.514444
MPH_PER_KNOT = 1.15078
HPA_PER_INHG = 33.8639


def c_to_f(c: Column) -> Column:
    return c * 9 / 5 + 32


def f_to_c(f: Column) -> Column:
    return (f - 32) * 5 / 9


def mps_to_mph(v: Column) -> Column:
    return v * MPH_PER_MPS


def mph_to_mps(v: Column) -> Column:
    return v / MPH_PER_MPS


def knots_to_mps(v: Column) -> Column:
    return v * MPS_PER_KNOT


def knots_to_mph(v: Column) -> Column:
    return v * MPH_PER_KNOT


def hpa_to_inhg(p: Column) -> Column:
    return p / HPA_PER_INHG


def inhg_to_hpa(p: Column) -> Column:
    return p * HPA_PER_INHG


CONVERSIONS = {
    "c_to_f": c_to_f, "f_to_c": f_to_c, "mps_to_mph": mps_to_mph, "mph_to_mps": mph_to_mps,
    "knots_to_mps": knots_to_mps, "knots_to_mph": knots_to_mph,
    "hpa_to_inhg": hpa_to_inhg, "inhg_to_hpa": inhg_to_hpa,
}


def convert_units(df, conversions: dict[str, str]):
    """Apply ``{column: conversion_name}`` to a DataFrame in one projection."""
    return df.withColumns({c: CONVERSIONS[name](F.col(c)) for c, name in conversions.items()})


def nan_to_null(c: Column) -> Column:
    """Missing values are SQL NULL only; NaN from a source becomes null."""
    return F.nanvl(c, F.lit(None).cast("double"))
