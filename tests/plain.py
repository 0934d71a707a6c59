"""Plain-Python readings of incident values, for tests that search directly."""

from __future__ import annotations

import math
import re
from datetime import datetime

TIME = re.compile(r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2}) ([AaPp])[Mm]")


def read_time(text: str | None) -> datetime | None:
    """12-hour, month-first text as a time; anything else as None."""
    found = TIME.fullmatch(text or "")
    if not found:
        return None
    month, day, year, hour, minute, second = map(int, found.groups()[:6])
    if not 1 <= hour <= 12:
        return None
    try:
        return datetime(year, month, day, hour % 12 + (12 if found[7] in "Pp" else 0), minute, second)
    except ValueError:
        return None


def ground_distance(a: tuple, b: tuple) -> float:
    """Metres between two (latitude, longitude); infinite where one is missing."""
    if not all(x is not None and math.isfinite(x) for x in (*a, *b)):
        return math.inf
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    half = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(half)))
