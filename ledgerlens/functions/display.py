"""Display text for metric values."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def fixed_decimals(value: Column, places: int = 4) -> Column:
    """Round half-up and print exactly ``places`` digits after the point."""
    rounded = F.round(value.cast("decimal(38,18)"), places)
    return rounded.cast(f"decimal(38,{places})").cast("string")


def percent_text(value: Column, places: int = 2) -> Column:
    """A ratio as a percentage, rounded half-up, followed by ``%``."""
    return F.concat(fixed_decimals(value.cast("decimal(28,18)") * F.lit(100), places), F.lit("%"))


def integer_text(value: Column) -> Column:
    """A whole number in plain digits."""
    return value.cast("decimal(38,0)").cast("string")
