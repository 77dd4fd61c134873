"""Column expressions shared by the operators: raw value parsing, time and rounding."""

from wattlane.functions.values import (
    is_blank,
    trim_white_space,
    is_missing,
    number_or_null,
    number_is_malformed,
    parse_rfc1123,
    rfc1123_is_malformed,
    valid_zone,
)
from wattlane.functions.time import (
    epoch_seconds,
    hours_between,
    local_midnight_utc,
    wall_clock,
)
from wattlane.functions.rounding import round_half_away

__all__ = [
    "epoch_seconds",
    "hours_between",
    "is_blank",
    "trim_white_space",
    "is_missing",
    "local_midnight_utc",
    "number_is_malformed",
    "number_or_null",
    "parse_rfc1123",
    "rfc1123_is_malformed",
    "round_half_away",
    "valid_zone",
    "wall_clock",
]
