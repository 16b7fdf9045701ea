"""Expressions for cleaning and encoding scalar values."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Return true for finite values, false for infinities and NaN (which Spark sorts above infinity), null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def map_values(value: Column, mapping: Mapping) -> Column:
    """Look up ``value`` in a literal map, returning null for missing keys."""
    return F.try_element_at(
        F.create_map(*(F.lit(item) for entry in mapping.items() for item in entry)),
        value,
    )


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide ``numerator`` by ``denominator``, returning 0 when the denominator is 0."""
    return F.when(denominator == 0, 0.0).otherwise(F.try_divide(numerator, denominator))


def round_half_even(value: Column, digits: int) -> Column:
    """Round to ``digits`` decimal places as NumPy does: scale, round half to even, then scale back."""
    return F.rint(value * 10.0**digits) / 10.0**digits
