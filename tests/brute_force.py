"""A plain-Python reading of landing files, used as the expected result in tests."""

from __future__ import annotations

import datetime as dt
import json
import re

TIME_RE = re.compile(r"(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}(?::\d{2})?)(?:\.(\d+))?"
                     r"(?:Z|z|[+-]\d{2}(?::?\d{2})?)?")
KEYS = ["datetime_iso8601", "user_event", "user_login", "ip_address"]


class Rejected(Exception):
    pass


def _no_repeats(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Rejected("repeated key")
    return dict(pairs)


def _no_constants(name):
    raise Rejected(f"bad literal {name}")


def parse_time(text):
    m = TIME_RE.fullmatch(text)
    if not m:
        return None
    date, clock, frac = m.groups()
    if len(clock) == 5:
        clock += ":00"
    frac = (frac or "")[:6].ljust(6, "0")
    try:
        return dt.datetime.fromisoformat(f"{date}T{clock}.{frac}")
    except ValueError:
        return None


def parse_body(body: str, check_times: bool = True):
    """Return ('empty', []) | ('ok', records) | ('rejected', None)."""
    if body.strip(" \t\r\n") == "":
        return "empty", []
    try:
        doc = json.loads(body, object_pairs_hook=_no_repeats, parse_constant=_no_constants)
    except (ValueError, Rejected):
        return "rejected", None
    records = doc if isinstance(doc, list) else [doc]
    if check_times:
        for r in records:
            if isinstance(r, dict) and isinstance(r.get("datetime_iso8601"), str):
                if parse_time(r["datetime_iso8601"]) is None:
                    return "rejected", None
    return "ok", records


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False, sort_keys=True)


def raw_rows(name: str, records):
    out = []
    for i, r in enumerate(records, start=1):
        r = r if isinstance(r, dict) else {}
        t = r.get("datetime_iso8601")
        out.append((name, i, parse_time(t) if isinstance(t, str) else None,
                    as_text(r.get("user_event")), as_text(r.get("user_login")),
                    as_text(r.get("ip_address"))))
    return out


def latest(arrivals):
    """arrivals: (file_name, landed_at, body) -> {file_name: (landed_at, body)}."""
    best = {}
    for name, landed, body in arrivals:
        if name not in best or landed > best[name][0]:
            best[name] = (landed, body)
    return best
