"""Plain-Python statements of the record decoding rules, used as test expectations."""

from __future__ import annotations

import datetime as dt
import json
import re

ID_KEYS = ["Tweet_Id", "TweetId", "Tweet Id"]
COUNTERS = ["ReplyCount", "RetweetCount", "LikeCount", "QuoteCount", "hastag_counts"]
DATETIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}")
ISO = re.compile(
    r"([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,9})?)?)(Z|[+-][0-9]{2}(?::?[0-9]{2})?)?"
)


def parse_datetime(text):
    """'YYYY-MM-DD HH:MM:SS+HH:MM' to a naive UTC datetime, else None."""
    if text is None or not DATETIME.fullmatch(text):
        return None
    try:
        t = dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S%z")
    except ValueError:
        return None
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def parse_iso(text):
    if not isinstance(text, str):
        return None
    m = ISO.fullmatch(text)
    if not m:
        return None
    day, clock, zone = m.groups()
    frac = ""
    if "." in clock:
        clock, frac = clock.split(".")
    if clock.count(":") == 1:
        clock += ":00"
    try:
        t = dt.datetime.strptime(f"{day} {clock}", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    if frac:
        t += dt.timedelta(microseconds=int((frac + "000000")[:6]))
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        digits = zone[1:].replace(":", "")
        hours, minutes = int(digits[:2]), int(digits[2:4] or 0)
        t -= sign * dt.timedelta(hours=hours, minutes=minutes)
    return t


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, ensure_ascii=False, separators=(",", ":")) if isinstance(v, (dict, list)) else str(v)


def as_int(v, bits=32):
    s = as_text(v)
    if s is None or not re.fullmatch(r"-?[0-9]+", s):
        return None
    n = int(s)
    return n if -(2 ** (bits - 1)) <= n < 2 ** (bits - 1) else None


def decode_post(data: bytes):
    """(decoded dict or None, reject reason or None) for one payload."""
    text = data.decode("utf-8", "replace")
    try:
        obj = json.loads(text)
    except ValueError:
        return None, "bad_json"
    if not isinstance(obj, dict):
        return None, "bad_json"
    t = parse_iso(obj.get("event_time")) or parse_datetime(as_text(obj.get("Datetime")))
    if t is None:
        return None, "no_time"
    t = t.replace(microsecond=t.microsecond // 1000 * 1000)
    row = {
        "Datetime": as_text(obj.get("Datetime")),
        "Tweet_Id": next((as_text(obj[k]) for k in ID_KEYS if obj.get(k) is not None), None),
        "Text": as_text(obj.get("Text")),
        "Username": as_text(obj.get("Username")),
        "Language": as_text(obj.get("Language")),
        "hashtag": as_text(obj.get("hashtag")),
        "event_time": t,
    }
    for c in COUNTERS:
        row[c] = as_int(obj.get(c))
    return row, None


def json_object(data: bytes):
    """The payload as a dict when it is a whole JSON object, else None."""
    try:
        obj = json.loads(data.decode("utf-8", "replace"))
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None
