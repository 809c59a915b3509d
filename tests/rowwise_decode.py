"""A brute-force, row-by-row decoder written directly from the decoding rules
with Python's json module. Tests compare the Spark decoder against it."""

from __future__ import annotations

import json
import math
import struct
from decimal import Decimal

FIELDS = ["osm_id", "osm_type", "layer", "surface", "highway", "tunnel", "bridge",
          "longitude", "latitude", "geom_type", "location"]
COORDS = ("longitude", "latitude")


def f32(x: float) -> float:
    if math.isnan(x) or math.isinf(x):
        return x
    try:
        return struct.unpack("f", struct.pack("f", x))[0]
    except OverflowError:
        return math.copysign(math.inf, x)


def parse(value: bytes | None):
    """The payload as a dict of (kind, text) tokens, or None when unreadable."""
    if value is None or len(value) == 0:
        return None, "null_value"
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return None, "invalid_utf8"
    try:
        obj = json.loads(
            text,
            parse_float=lambda x: ("F", x),
            parse_int=lambda x: ("I", x),
            parse_constant=lambda x: ("C", x),
        )
    except (json.JSONDecodeError, RecursionError):
        return None, "malformed_json"
    if not isinstance(obj, dict):
        return None, "malformed_json"
    return obj, None


def decode(value, normalize: bool) -> dict:
    obj, _ = parse(value)
    out = {f: None for f in FIELDS}
    if obj is None:
        return out
    for f in FIELDS:
        if f not in obj:
            continue
        v = obj[f]
        if f == "osm_id":
            if isinstance(v, tuple) and v[0] == "I":
                n = int(v[1])
                out[f] = n if -(2**31) <= n < 2**31 else None
            elif normalize and isinstance(v, tuple) and v[0] == "F":
                d = Decimal(v[1])
                if d == d.to_integral_value() and -(2**31) <= d < 2**31:
                    out[f] = int(d)
        elif f in COORDS:
            if isinstance(v, tuple) and v[0] in ("I", "F"):
                out[f] = f32(float(v[1]))
            elif isinstance(v, tuple) and v[1] == "NaN" and not normalize:
                out[f] = float("nan")
        else:
            if isinstance(v, str):
                out[f] = v
            elif isinstance(v, tuple) and v[0] == "I":
                out[f] = str(int(v[1])) if normalize else v[1]
            elif isinstance(v, tuple) and v[0] == "F":
                d = Decimal(v[1])
                out[f] = str(int(d)) if normalize and d == d.to_integral_value() else v[1]
    return out
