"""Plain-Python statements of the message and cell rules, used as brute-force checks."""

from __future__ import annotations

import json
import math
import struct

INT32 = (-2 ** 31, 2 ** 31 - 1)


class _Int(int):
    pass


class _Float(float):
    pass


def _no_constants(name):
    raise ValueError(name)


def _pairs(pairs):
    names = [k for k, _ in pairs]
    obj = dict(pairs)
    obj["__repeated__"] = {n for n in ("region", "year", "magnitude") if names.count(n) > 1}
    return obj


def decode(value):
    """(region, year, magnitude) of a message by the strict JSON rules; None where unusable."""
    if value is None:
        return (None, None, None)
    try:
        obj = json.loads(value, object_pairs_hook=_pairs, parse_constant=_no_constants,
                         parse_int=lambda s: _Int(int(s)), parse_float=lambda s: _Float(float(s)))
    except (ValueError, RecursionError):
        return (None, None, None)
    if not isinstance(obj, dict) or obj["__repeated__"]:
        return (None, None, None)
    region = obj.get("region")
    region = region if isinstance(region, str) else None
    year = obj.get("year")
    year = int(year) if isinstance(year, _Int) and INT32[0] <= year <= INT32[1] else None
    mag = obj.get("magnitude")
    mag = float(mag) if isinstance(mag, (_Int, _Float)) and not isinstance(mag, bool) else None
    if mag is not None and not math.isfinite(mag):
        mag = None
    return (region, year, mag)


def counters(values, threshold=5.0):
    out = {}
    for v in values:
        region, year, mag = decode(v)
        if region is None or year is None or mag is None:
            continue
        key = f"{region}_{year}"
        n, s = out.get(key, (0, 0))
        out[key] = (n + 1, s + (1 if mag >= threshold else 0))
    return out


def long_bytes(n: int) -> bytes:
    return struct.pack(">q", n)


def double_bytes(x: float) -> bytes:
    return struct.pack(">d", x)


def bytes_long(b: bytes):
    return struct.unpack(">q", b)[0] if b is not None and len(b) == 8 else None


def bytes_double(b: bytes):
    return struct.unpack(">d", b)[0] if b is not None and len(b) == 8 else None
