"""Rounding helpers for reports and rankings."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half up to one decimal place.

    Returns null if ``total`` is zero. Integer division avoids floating-point error at exact halves.
    """
    tenths = F.call_function("div", part * 2000 + total, total * 2)
    return F.when(total > 0, tenths / 10.0)


def quantized_sort_key(value: Column, decimals: int) -> Column:
    """Return a sort key that ties values equal to ``decimals`` places; far cheaper than rounding."""
    return F.floor(value * 10**decimals + 0.5)
