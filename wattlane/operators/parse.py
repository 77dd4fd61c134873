"""From raw lines to flat session rows.

A raw line is one JSON session object. Every leaf is read as text so that missing values
(absent, null or empty) can be told apart from malformed ones; values are then cast with
``try_*`` functions, so a bad row is marked rather than failing the job. Request revisions are
read as maps, which keeps an empty revision ``{}`` distinguishable from one with null fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattlane.functions import (
    is_blank,
    is_missing,
    number_is_malformed,
    number_or_null,
    parse_rfc1123,
    rfc1123_is_malformed,
    trim_white_space,
    valid_zone,
)

# Raw keys that every session must carry, in the order they are reported when missing.
REQUIRED_KEYS = ["sessionID", "stationID", "connectionTime", "disconnectTime", "kWhDelivered", "timezone"]

_TOP_LEVEL_TEXT_KEYS = [
    "sessionID", "siteID", "clusterID", "stationID", "spaceID", "userID", "timezone",
    "connectionTime", "disconnectTime", "doneChargingTime", "kWhDelivered",
]
_CORRUPT = "_corrupt_record"

RAW_SESSION_SCHEMA = T.StructType(
    [T.StructField(k, T.StringType()) for k in _TOP_LEVEL_TEXT_KEYS]
    + [
        T.StructField("userInputs", T.ArrayType(T.MapType(T.StringType(), T.StringType()))),
        T.StructField(_CORRUPT, T.StringType()),
    ]
)

# Strict JSON: no single quotes, no comments, no unquoted names; broken lines land in the
# corrupt-record column instead of failing the read.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
}

# The 19 flattened session columns, in order.
BRONZE_COLUMNS = [
    "session_id", "site", "site_id", "cluster_id", "station_id", "space_id", "user_id", "timezone",
    "connection_time", "disconnect_time", "done_charging_time", "kwh_delivered", "kwh_requested",
    "miles_requested", "wh_per_mile", "minutes_available", "requested_departure",
    "payment_required", "user_input_count",
]
REQUEST_COLUMNS = [
    "user_input_count", "kwh_requested", "miles_requested", "wh_per_mile", "minutes_available",
    "requested_departure", "payment_required",
]
LINE_KEY = ["site", "file_name", "line_no"]
# Columns of a flattened line: its origin, the session columns and the parse error.
FLAT_COLUMNS = LINE_KEY + [c for c in BRONZE_COLUMNS if c != "site"] + ["error"]

# Lowest possible ranking key: a revision without a modification time ranks below all others.
_NO_TIME_RANK = -(2**62)


def scan_raw_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines of complete ``.jsonl`` files with their origin.

    ``.jsonl.part`` files (interrupted downloads) are left out; blank lines are dropped but
    keep using up their line numbers. The body is passed on untouched.
    """
    kept = lines.filter(F.col("file_name").endswith(".jsonl") & ~is_blank(F.col("body")))
    return kept.select(
        "site",
        "file_name",
        "line_no",
        F.concat(F.col("file_name"), F.lit(":"), F.col("line_no").cast("string")).alias("source"),
        "body",
    )


def _names_where(pairs: list[tuple[str, Column]]) -> Column:
    """Comma-separated names whose condition holds, in list order; '' when none does."""
    return F.array_join(F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in pairs])), ", ")


def _latest_revision(revisions: Column) -> Column:
    """The revision with the greatest modification time; the first listed wins ties.

    Maps cannot be ordered, so the maximum is taken over (time, -position) pairs and the
    winning position is then looked up in the array.
    """
    keyed = F.transform(
        revisions,
        lambda r, i: F.struct(
            F.coalesce(F.unix_micros(parse_rfc1123(r["modifiedAt"])), F.lit(_NO_TIME_RANK)).alias("k"),
            (-i).alias("neg_pos"),
        ),
    )
    return F.get(revisions, -F.array_max(keyed)["neg_pos"])


def flatten_sessions(scanned: DataFrame) -> DataFrame:
    """Parse raw lines into the 19 session columns, or mark them unparseable.

    Input: rows of ``scan_raw_lines``. ``error`` is null for a good row; otherwise it starts
    with ``unparseable: `` and names the missing or malformed keys, and all parsed columns are
    null. Ids are kept verbatim; unknown keys are ignored.

    The work is a chain of narrow projections: decode the JSON once, pick the winning request
    revision once, parse each value once, then derive the error from raw text and parsed
    value. Every stage reads only the previous stage's columns, so no value is parsed twice.
    """
    body = F.col("body")
    trimmed = trim_white_space(body)

    def braced(text: Column) -> Column:
        return text.startswith("{") & text.endswith("}")

    decoded = scanned.select(
        *LINE_KEY,
        # As the one element of an array, so that text after the object doesn't go unnoticed.
        F.from_json(F.concat(F.lit("["), body, F.lit("]")), T.ArrayType(RAW_SESSION_SCHEMA), JSON_OPTIONS).alias("all"),
        # Trimming reads the whole line, so only lines that don't begin and end with a brace are trimmed.
        F.when(braced(body), F.lit(True)).otherwise(braced(trimmed)).alias("braced"),
    )

    decoded = decoded.select(*LINE_KEY, "braced", F.when(F.size("all") == 1, F.get("all", F.lit(0))).alias("j"))
    j = F.col("j")
    revisions = j["userInputs"]
    raw = decoded.select(
        *LINE_KEY,
        "braced",
        (F.col("braced") & j.isNotNull() & j[_CORRUPT].isNull()).alias("is_object"),
        *[j[k].alias(k) for k in _TOP_LEVEL_TEXT_KEYS],
        F.coalesce(F.size(revisions), F.lit(0)).cast("bigint").alias("user_input_count"),
        F.coalesce(F.exists(revisions, lambda x: x.isNull()), F.lit(False)).alias("null_revision"),
        F.coalesce(F.exists(revisions, lambda x: rfc1123_is_malformed(x["modifiedAt"])), F.lit(False))
        .alias("bad_modified"),
        _latest_revision(revisions).alias("w"),
    )

    w = F.col("w")
    winner_empty = F.coalesce(F.size(w) == 0, F.lit(False))
    payment_text = F.lower(w["paymentRequired"])
    payment = (
        F.when(w.isNull() | winner_empty, F.lit(None).cast("boolean"))
        .when(payment_text.isNull(), F.lit(False))
        .when(payment_text.isin("true", "1"), F.lit(True))
        .when(payment_text.isin("false", "0"), F.lit(False))
    )
    request_text = {
        "kWhRequested": w["kWhRequested"],
        "milesRequested": w["milesRequested"],
        "WhPerMile": w["WhPerMile"],
        "minutesAvailable": w["minutesAvailable"],
        "requestedDeparture": w["requestedDeparture"],
    }
    typed = raw.select(
        "*",
        *[v.alias(k) for k, v in request_text.items()],
        (w.isNotNull() & ~winner_empty & payment_text.isNotNull()).alias("payment_given"),
        payment.alias("payment_required"),
        parse_rfc1123(F.col("connectionTime")).alias("connection_time"),
        parse_rfc1123(F.col("disconnectTime")).alias("disconnect_time"),
        parse_rfc1123(F.col("doneChargingTime")).alias("done_charging_time"),
        number_or_null(F.col("kWhDelivered")).alias("kwh_delivered"),
        valid_zone(F.col("timezone")).alias("zone_ok"),
    ).drop("w")
    typed = typed.select(
        "*",
        number_or_null(F.col("kWhRequested")).alias("kwh_requested"),
        number_or_null(F.col("milesRequested")).alias("miles_requested"),
        number_or_null(F.col("WhPerMile")).alias("wh_per_mile"),
        number_or_null(F.col("minutesAvailable")).alias("minutes_available"),
        parse_rfc1123(F.col("requestedDeparture")).alias("requested_departure"),
    )

    def bad_time(raw_name: str, parsed_name: str) -> Column:
        return ~is_missing(F.col(raw_name)) & F.col(parsed_name).isNull()

    def bad_number(raw_name: str, parsed_name: str) -> Column:
        return F.col(raw_name).isNotNull() & F.col(parsed_name).isNull()

    missing = _names_where([(k, is_missing(F.col(k))) for k in REQUIRED_KEYS])
    malformed = _names_where([
        ("connectionTime", bad_time("connectionTime", "connection_time")),
        ("disconnectTime", bad_time("disconnectTime", "disconnect_time")),
        ("doneChargingTime", bad_time("doneChargingTime", "done_charging_time")),
        ("kWhDelivered", bad_number("kWhDelivered", "kwh_delivered")),
        ("timezone", ~is_missing(F.col("timezone")) & ~F.col("zone_ok")),
        ("userInputs", F.col("null_revision")),
        ("userInputs.modifiedAt", F.col("bad_modified")),
        ("kWhRequested", bad_number("kWhRequested", "kwh_requested")),
        ("milesRequested", bad_number("milesRequested", "miles_requested")),
        ("WhPerMile", bad_number("WhPerMile", "wh_per_mile")),
        ("minutesAvailable", bad_number("minutesAvailable", "minutes_available")),
        ("requestedDeparture", bad_time("requestedDeparture", "requested_departure")),
        ("paymentRequired", F.col("payment_given") & F.col("payment_required").isNull()),
    ])
    error = (
        F.when(~F.col("is_object") & F.col("braced"), F.lit("unparseable: invalid JSON"))
        .when(~F.col("is_object"), F.lit("unparseable: not a JSON object"))
        .when(missing != "", F.concat(F.lit("unparseable: missing required field(s): "), missing))
        .when(malformed != "", F.concat(F.lit("unparseable: malformed value in "), malformed))
    )
    checked = typed.select("*", error.alias("error"))

    parsed = {
        "session_id": F.col("sessionID"),
        "site_id": F.col("siteID"),
        "cluster_id": F.col("clusterID"),
        "station_id": F.col("stationID"),
        "space_id": F.col("spaceID"),
        "user_id": F.when(~is_missing(F.col("userID")), F.col("userID")),
        "timezone": F.col("timezone"),
    }
    good = F.col("error").isNull()
    cols = [F.col(c) for c in LINE_KEY]
    for name in BRONZE_COLUMNS:
        if name == "site":
            continue
        value = parsed.get(name, F.col(name))
        cols.append(F.when(good, value).alias(name))
    cols.append(F.col("error"))
    return checked.select(*cols)


def latest_request(flat: DataFrame) -> DataFrame:
    """The winning request revision's columns and the revision count of each parsed session."""
    return flat.filter(F.col("error").isNull()).select(*LINE_KEY, *REQUEST_COLUMNS)


# The scanned lines stated in DuckDB SQL over the session_lines table, used to test the scan.
SCANNED_LINES_SQL = """
SELECT site, file_name, line_no,
       file_name || ':' || CAST(line_no AS VARCHAR) AS source,
       body
FROM session_lines
WHERE file_name LIKE '%.jsonl'
  AND trim(body, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> ''
"""
