"""Plain-Python versions of the reading-line grammar and record text, for brute-force checks."""

from __future__ import annotations

import decimal
import json
import math
import re

_LONG = re.compile(r"[+-]?[0-9]+")
_DOUBLE = re.compile(r"[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)")
_EDGE = "".join(chr(c) for c in range(0x21))


def fields(line: str) -> list[str]:
    if line == "":
        return [""]
    stripped = re.sub(r",+\Z", "", line)
    return [] if stripped == "" else stripped.split(",")


def parse(line: str):
    f = fields(line)
    if len(f) < 3 or not _LONG.fullmatch(f[1]):
        return None
    ts = int(f[1])
    if not -(2 ** 63) <= ts < 2 ** 63:
        return None
    t = f[2].strip(_EDGE)
    if not _DOUBLE.fullmatch(t):
        return None
    return f[0], ts, float(t)


def java_double(x: float) -> str:
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    sign, digits, exp = decimal.Decimal(repr(x)).as_tuple()
    d = "".join(map(str, digits))
    stripped = d.rstrip("0")
    exp += len(d) - len(stripped)
    d = stripped
    e = len(d) - 1 + exp
    s = "-" if sign else ""
    if 1e-3 <= abs(x) < 1e7:
        if e >= 0:
            return s + d[:e + 1].ljust(e + 1, "0") + "." + (d[e + 1:] or "0")
        return s + "0." + "0" * (-e - 1) + d
    return s + d[0] + "." + (d[1:] or "0") + "E" + str(e)


def record_text(id_: str, ts: int, t: float) -> str:
    return f"SensorReadingEntity(id={id_}, timestamp={ts}, temperature={java_double(t)})"


def json_value(text: str):
    """Parse stored JSON, mapping the quoted NaN back to a float NaN for comparison."""
    obj = json.loads(text)
    if obj.get("temperature") == "NaN":
        obj["temperature"] = "NaN"
    return obj
