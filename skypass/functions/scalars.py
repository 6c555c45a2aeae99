"""Scalar expressions for validating and cleaning untrusted values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinite values. Spark orders NaN above infinity, so one comparison covers both."""
    return F.coalesce(F.abs(value) < float("inf"), F.lit(False))


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp ``value`` to the given bounds. Null becomes ``low`` and NaN becomes ``high``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def normalize_label(col_name: str) -> Column:
    """Trim and lowercase a free-text label, defaulting to ``unknown`` if it is null or empty."""
    label = F.lower(F.trim(col_name))
    return F.when(label != "", label).otherwise("unknown")
