"""Arithmetic helpers that return null for undefined results instead of raising or returning NaN."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_to_tenth(value: Column) -> Column:
    """Round to one decimal with ties to even, so that 31.25 becomes 31.2."""
    return F.rint(value * 10) / 10


def percent(part: Column, total: Column) -> Column:
    """Return `part` as an unrounded percentage of `total`, or null if `total` is zero."""
    return F.try_divide(part * 100.0, total)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, value)


def null_outside_range(value: Column, low: float, high: float) -> Column:
    """Replace values outside the inclusive range with null, so charts show them as gaps."""
    return F.when(value.between(low, high), value)


def adjusted_demand(sold_units: Column, returned_units: Column) -> Column:
    """Return units sold minus units returned, as a bigint to avoid overflow. May be negative."""
    return sold_units.cast("bigint") - returned_units
