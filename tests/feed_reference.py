"""A plain-Python statement of the raw-feed rules, used to check the Spark jobs.

It reads the landed table with pyarrow and applies the rules line by line; it
is deliberately naive and only suits small test tables.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from pathlib import Path

import pyarrow.parquet as pq

_CREATED = re.compile(r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
                      r"[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}$")
BOX = (-130.0, -20.0, 100.0, 50.0)


class _Obj(dict):
    repeated = False


def _pairs(pairs):
    d = _Obj(pairs)
    d.repeated = len(d) != len(pairs)
    return d


def _no_constants(_):
    raise ValueError("not JSON")


def parse(value: str):
    """The object of a line, or None when the line is not exactly one object
    without repeated top-level keys."""
    try:
        obj = json.loads(value.strip(" \t\r\n"), object_pairs_hook=_pairs, parse_constant=_no_constants)
    except (ValueError, RecursionError):
        return None
    if not isinstance(obj, dict) or obj.repeated:
        return None
    return obj


def status(value: str) -> str:
    obj = parse(value)
    if obj is None:
        return "malformed"
    return "accepted" if isinstance(obj.get("text"), str) else "no_text"


def is_int(x) -> bool:
    return type(x) is int and -(2 ** 63) <= x < 2 ** 63


def as_int(x):
    return x if is_int(x) else None


def as_str(x):
    return x if isinstance(x, str) else None


def as_num(x):
    return float(x) if type(x) in (int, float) else None


def obj_get(o, *path):
    for p in path:
        if isinstance(o, dict) and p in o:
            o = o[p]
        elif isinstance(o, list) and isinstance(p, int) and 0 <= p < len(o):
            o = o[p]
        else:
            return None
    return o


def created(o):
    s = as_str(o.get("created_at"))
    if s is None or not _CREATED.match(s):
        return None
    try:
        t = dt.datetime.strptime(s[4:], "%b %d %H:%M:%S %z %Y")
    except ValueError:
        return None
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def point(o):
    lon = as_num(obj_get(o, "coordinates", "coordinates", 0))
    lat = as_num(obj_get(o, "coordinates", "coordinates", 1))
    return lon, lat


def in_box(lon, lat) -> bool:
    return lon is not None and lat is not None and BOX[0] <= lon <= BOX[2] and BOX[1] <= lat <= BOX[3]


def hashtags(text: str) -> list[str]:
    return [p for p in text.split(" ") if "#" in p]


def lines(root) -> dict[int, tuple]:
    """line_no -> (received_at, value), copies removed."""
    t = pq.read_table(Path(root) / "feed_lines.parquet").to_pylist()
    return {r["line_no"]: (_naive(r["received_at"]), r["value"]) for r in t}


def _naive(t: dt.datetime) -> dt.datetime:
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t.tzinfo else t


def accepted(root) -> list[tuple[int, dt.datetime, str, dict]]:
    """(line_no, received_at, raw value, object) of every accepted line."""
    out = []
    for n, (rec, v) in sorted(lines(root).items()):
        o = parse(v)
        if o is not None and isinstance(o.get("text"), str):
            out.append((n, rec, v, o))
    return out


def first_per_id(rows, id_of):
    """Keep the row with the smallest line_no per id (rows sorted by line_no)."""
    seen = {}
    for r in rows:
        i = id_of(r)
        if i is not None and i not in seen:
            seen[i] = r
    return seen


def track_terms(root) -> list[str]:
    t = pq.read_table(Path(root) / "track_terms.parquet").to_pylist()
    return sorted({r["term"].strip() for r in t if r["term"].strip()})
