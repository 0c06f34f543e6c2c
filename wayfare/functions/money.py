"""Surge multipliers and fares, computed in DECIMAL so cents round half-up exactly."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surge multiplier for start hours 0, 1, ..., 23.
SURGE_BY_HOUR = [1.5, 1.6, 1.4, 1.1, 1.0, 1.0, 1.1, 1.6, 1.8, 1.5, 1.1, 1.0,
                 1.2, 1.1, 1.0, 1.1, 1.3, 1.7, 1.9, 1.8, 1.5, 1.3, 1.4, 1.5]
# Fare formula: base charge plus a per-mile rate, times the surge.
BASE_FARE = Decimal("2.50")
RATE_PER_MILE = Decimal("1.75")

MONEY = "decimal(20,6)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surge_multiplier(hour) -> Column:
    """Surge for an hour 0-23 as DECIMAL(2,1); 1.0 for any other hour or null."""
    table = F.array(*[F.lit(Decimal(str(v))) for v in SURGE_BY_HOUR])
    return F.coalesce(F.try_element_at(table, _col(hour) + F.lit(1)),
                      F.lit(Decimal("1.0")))


def estimate_fare(miles, hour) -> Column:
    """(2.50 + 1.75 * miles) * surge, exact in decimal, rounded half-up to cents."""
    m = _col(miles).cast(MONEY)
    return F.round((F.lit(BASE_FARE) + F.lit(RATE_PER_MILE) * m) * surge_multiplier(hour), 2)


def round_half_up(c, digits: int = 2) -> Column:
    """Round half-up (away from zero on ties) through DECIMAL, returned as double.

    Doubles are first widened to 12 decimal places, which keeps values that are
    written with few decimals exact.
    """
    return F.round(_col(c).cast("decimal(38,12)"), digits).cast("double")
