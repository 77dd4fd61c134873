"""A plain-Python restatement of the ingest rules, row by row, used as a brute-force oracle.

It follows the written rules directly (json.loads, strptime, loops and dictionaries) and
shares no code with the Spark implementation.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
import zoneinfo

REQUIRED = ["sessionID", "stationID", "connectionTime", "disconnectTime", "kWhDelivered", "timezone"]
RULES = ["disconnect_before_connect", "negative_energy", "done_charging_outside_session",
         "implausible_average_power", "session_longer_than_72h"]
_TIME = re.compile(r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun), \d{2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
                   r"\d{4} \d{2}:\d{2}:\d{2} GMT$")
_NUMBER = re.compile(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$")
ZONES = set(zoneinfo.available_timezones()) - {"localtime", "Factory"}


class Bad(Exception):
    pass


def _text(v):
    """A JSON leaf as the text a string-typed reader sees."""
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"))
    return json.dumps(v)


def parse_time(v):
    t = _text(v)
    if t is None or t == "":
        return None
    if not _TIME.match(t):
        raise Bad("time")
    try:
        return dt.datetime.strptime(t[5:], "%d %b %Y %H:%M:%S GMT").replace(tzinfo=dt.timezone.utc)
    except ValueError as e:
        raise Bad("time") from e


def parse_number(v, allow_missing=True):
    t = _text(v)
    if t is None:
        return None
    if not _NUMBER.match(t):
        raise Bad("number")
    x = float(t)
    if math.isinf(x) or math.isnan(x):
        raise Bad("number")
    return x


def _reject_constant(name):
    raise ValueError(name)


def flatten(body: str) -> dict:
    """The flattened session of one line, or {'error': ...}."""
    try:
        obj = json.loads(body, parse_constant=_reject_constant)
    except ValueError:
        return {"error": "unparseable: invalid JSON"}
    if not isinstance(obj, dict):
        return {"error": "unparseable: not a JSON object"}
    missing = [k for k in REQUIRED if obj.get(k) is None or obj.get(k) == ""]
    if missing:
        return {"error": "unparseable: missing required field(s): " + ", ".join(missing)}
    try:
        revisions = obj.get("userInputs")
        if revisions is not None and not isinstance(revisions, list):
            raise Bad("userInputs")
        revisions = revisions or []
        if any(not isinstance(r, dict) for r in revisions):
            raise Bad("userInputs")
        keyed = []
        for i, r in enumerate(revisions):
            t = parse_time(r.get("modifiedAt"))
            keyed.append(((t.timestamp() if t else -math.inf), -i, r))
        winner = max(keyed, key=lambda k: (k[0], k[1]))[2] if keyed else None
        zone = _text(obj["timezone"])
        if zone not in ZONES:
            raise Bad("timezone")
        row = {
            "session_id": _text(obj["sessionID"]),
            "site_id": _text(obj.get("siteID")),
            "cluster_id": _text(obj.get("clusterID")),
            "station_id": _text(obj["stationID"]),
            "space_id": _text(obj.get("spaceID")),
            "user_id": None if obj.get("userID") in (None, "") else _text(obj.get("userID")),
            "timezone": zone,
            "connection_time": parse_time(obj["connectionTime"]),
            "disconnect_time": parse_time(obj["disconnectTime"]),
            "done_charging_time": parse_time(obj.get("doneChargingTime")),
            "kwh_delivered": parse_number(obj["kWhDelivered"]),
            "user_input_count": len(revisions),
        }
        w = winner or {}
        row["kwh_requested"] = parse_number(w.get("kWhRequested"))
        row["miles_requested"] = parse_number(w.get("milesRequested"))
        row["wh_per_mile"] = parse_number(w.get("WhPerMile"))
        row["minutes_available"] = parse_number(w.get("minutesAvailable"))
        row["requested_departure"] = parse_time(w.get("requestedDeparture"))
        if winner is None or winner == {}:
            row["payment_required"] = None
        else:
            p = _text(winner.get("paymentRequired"))
            if p is None:
                row["payment_required"] = False
            elif p.lower() in ("true", "false"):
                row["payment_required"] = p.lower() == "true"
            else:
                raise Bad("paymentRequired")
    except Bad as e:
        return {"error": f"unparseable: malformed value in {e}"}
    row["error"] = None
    return row


def reasons(row: dict) -> list[str]:
    c, d, done, kwh = row["connection_time"], row["disconnect_time"], row["done_charging_time"], row["kwh_delivered"]
    h = (d - c).total_seconds() / 3600
    fired = [
        d <= c,
        kwh < 0,
        done is not None and not (c <= done <= d),
        h > 0 and kwh / h > 30,
        h > 72,
    ]
    return [name for name, f in zip(RULES, fired) if f]


def ingest(lines: list[dict]) -> dict:
    """Bronze, quarantine and counters of raw line dictionaries (site, file_name, line_no, body)."""
    read = [ln for ln in lines if ln["file_name"].endswith(".jsonl") and ln["body"].strip() != ""]
    quarantine, valid = [], []
    for ln in sorted(read, key=lambda r: (r["site"].encode(), r["file_name"].encode(), r["line_no"])):
        row = flatten(ln["body"])
        source = f"{ln['file_name']}:{ln['line_no']}"
        if row["error"] is not None:
            quarantine.append({"site": ln["site"], "source": source, "session_id": None, "reason": row["error"],
                               "unparseable": True})
            continue
        why = reasons(row)
        if why:
            quarantine.append({"site": ln["site"], "source": source, "session_id": row["session_id"],
                               "reason": ";".join(why), "unparseable": False})
            continue
        valid.append(dict(row, site=ln["site"], file_name=ln["file_name"], line_no=ln["line_no"]))
    bronze = {}
    for row in valid:
        bronze.setdefault(row["session_id"], row)
    return {
        "read": len(read),
        "bronze": bronze,
        "quarantine": quarantine,
        "valid": valid,
        "duplicates": len(valid) - len(bronze),
    }
