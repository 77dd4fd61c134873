"""Parsing of raw leaf values.

Raw JSON leaves are read as text so that a missing value (absent, null or empty) can be told
apart from a malformed one. Each parser comes with a predicate saying whether a present value
failed to parse; the flattening operator turns those predicates into reject reasons.
"""

from __future__ import annotations

import functools
import zoneinfo

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# RFC 1123 time text in GMT, e.g. 'Tue, 02 Sep 2025 03:28:17 GMT'.
RFC1123_SHAPE = (
    r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun), \d{1,2} "
    r"(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) \d{4} \d{2}:\d{2}:\d{2} GMT$"
)
# The part after the weekday, as a Spark datetime pattern; 'z' reads the GMT zone, so the
# result is the UTC instant whatever the session time zone is.
RFC1123_BODY_PATTERN = "d MMM yyyy HH:mm:ss z"

# Decimal numbers as text: optional sign, digits with an optional fraction, optional exponent.
NUMBER_SHAPE = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def is_missing(c: Column) -> Column:
    """A value is missing when it is absent, null or the empty string."""
    return c.isNull() | (c == F.lit(""))


# White-space characters trimmed from raw lines (those of Java's \s).
WHITE_SPACE = " \t\n\r\f\u000b"


def is_blank(c: Column) -> Column:
    """A line is blank when nothing but white space remains after trimming both ends.

    An anchored match stops at the first other character, so long lines cost almost nothing.
    """
    return c.rlike(r"^[\s\x1c-\x1f\x85\p{Z}]*$")


def trim_white_space(c: Column) -> Column:
    """The text without white space at either end (a linear trim, no regular expression)."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def parse_rfc1123(c: Column) -> Column:
    """RFC 1123 GMT text to a UTC instant; null when missing or malformed."""
    ok = c.rlike(RFC1123_SHAPE)
    return F.when(ok, F.try_to_timestamp(F.substring(c, 6, 64), F.lit(RFC1123_BODY_PATTERN)))


def rfc1123_is_malformed(c: Column) -> Column:
    """True for a present time text that does not parse (wrong shape or impossible date)."""
    return ~is_missing(c) & parse_rfc1123(c).isNull()


def number_or_null(c: Column) -> Column:
    """Numeric JSON value or numeric text to a finite double; null when missing or malformed.

    JSON numbers arrive as their literal text. NaN and infinities are rejected: the JSON
    reader renders them quoted, which fails the shape test, and huge exponents overflow to
    an infinity, which fails the finiteness test.
    """
    v = F.when(c.rlike(NUMBER_SHAPE), F.trim(c).try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def number_is_malformed(c: Column) -> Column:
    """True for a present value (empty text counts as present) that is not a finite number."""
    return c.isNotNull() & number_or_null(c).isNull()


@functools.lru_cache(maxsize=1)
def iana_zone_names() -> tuple[str, ...]:
    """Names of the IANA time-zone database that Spark can convert to.

    Java lacks a few of the names that Python lists, and one such name would end the whole job.
    """
    zones = SparkSession.active().sparkContext._jvm.java.time.ZoneId
    known = {*zones.getAvailableZoneIds(), *zones.SHORT_IDS}
    return tuple(sorted((known & zoneinfo.available_timezones()) - {"localtime", "Factory"}))


def valid_zone(c: Column) -> Column:
    """True when the text is an IANA zone name (abbreviations such as 'PST' are not)."""
    return c.isin(list(iana_zone_names()))
