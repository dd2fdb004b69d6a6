"""Numeric helpers: shard numbers, unit conversion, ratios and price bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Price bands of the price mart, in report order; anything outside [0, 30),
# negative prices included, falls in the last band.
PRICE_BANDS = ["0-10", "10-20", "20-30", "30+"]


def hash_shard(c: Column, n: int) -> Column:
    """CRC-32 (zlib polynomial) of the UTF-8 bytes of ``c``, modulo ``n``; NULL stays NULL."""
    return (F.crc32(F.encode(c, "UTF-8")) % F.lit(n)).cast("int")


def minutes_to_hours(c: Column) -> Column:
    """Playtime minutes as hours."""
    return c / F.lit(60.0)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Floating division that gives NULL for a zero denominator."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def price_band(price: Column) -> Column:
    """Half-open bands [0, 10), [10, 20), [20, 30); everything else is ``30+``."""
    return (
        F.when((price >= 0) & (price < 10), F.lit("0-10"))
        .when((price >= 10) & (price < 20), F.lit("10-20"))
        .when((price >= 20) & (price < 30), F.lit("20-30"))
        .otherwise(F.lit("30+"))
    )
