"""Column expressions shared by the operators; all run inside the JVM."""

from wayfare.functions.money import (SURGE_BY_HOUR, estimate_fare, round_half_up,
                                     surge_multiplier)
from wayfare.functions.time import (day_name, minutes_between, month_name,
                                    parse_form_timestamp, parse_trip_timestamp,
                                    weekday)

__all__ = [
    "SURGE_BY_HOUR", "estimate_fare", "round_half_up", "surge_multiplier",
    "day_name", "minutes_between", "month_name", "parse_form_timestamp",
    "parse_trip_timestamp", "weekday",
]
