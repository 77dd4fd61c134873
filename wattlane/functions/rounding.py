"""Decimal rounding of reported figures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(c: Column, places: int) -> Column:
    """Round a double to ``places`` decimals, halves away from zero (Spark's HALF_UP)."""
    return F.round(c, places)
