"""Plain-Python point-in-region tests and sliding windows, for checking the
spatial and windowed jobs against a brute force over every (point, region) pair.

A point lies in a region when it lies in one of its polygons: on any ring's
boundary, or strictly inside the outer ring and strictly inside no hole.
Regions whose WKT is not a polygon or multipolygon of closed rings of four or
more points are unusable and hold nothing.
"""

from __future__ import annotations

import datetime as dt
import json
import re

_PAIR = re.compile(r"(-?[0-9.]+(?:[eE][-+]?[0-9]+)?)\s+(-?[0-9.]+(?:[eE][-+]?[0-9]+)?)")
EPOCH = dt.datetime(1970, 1, 1)


def parse_wkt(text):
    """WKT polygon or multipolygon -> list of polygons (lists of rings), or None."""
    if text is None:
        return None
    m = re.fullmatch(r"\s*(MULTIPOLYGON|POLYGON)\s*(\(.*\))\s*", text, re.S | re.I)
    if not m:
        return None
    body = _PAIR.sub(r"[\1, \2]", m.group(2)).replace("(", "[").replace(")", "]")
    try:
        nested = json.loads(body)
    except ValueError:
        return None
    polygons = nested if m.group(1).upper() == "MULTIPOLYGON" else [nested]
    for poly in polygons:
        for ring in poly:
            if len(ring) < 4 or ring[0] != ring[-1]:
                return None
    return polygons


def _on_segment(x, y, a, b):
    (ax, ay), (bx, by) = a, b
    if (bx - ax) * (y - ay) - (by - ay) * (x - ax) != 0:
        return False
    return min(ax, bx) <= x <= max(ax, bx) and min(ay, by) <= y <= max(ay, by)


def _strictly_inside(x, y, ring):
    inside = False
    for (ax, ay), (bx, by) in zip(ring, ring[1:]):
        if (ay > y) != (by > y) and x < ax + (y - ay) * (bx - ax) / (by - ay):
            inside = not inside
    return inside


def region_holds(polygons, x, y) -> bool:
    for poly in polygons:
        if any(_on_segment(x, y, a, b) for ring in poly for a, b in zip(ring, ring[1:])):
            return True
        if _strictly_inside(x, y, poly[0]) and not any(_strictly_inside(x, y, h) for h in poly[1:]):
            return True
    return False


class Regions:
    """Usable regions of a ``(the_geom, region_nam)`` list."""

    def __init__(self, rows):
        self.shapes = [(name, parse_wkt(geom)) for geom, name in rows]
        self.shapes = [(name, p) for name, p in self.shapes if p is not None]

    def holding(self, x, y) -> list:
        if x is None or y is None or x != x or y != y:
            return []
        return [name for name, p in self.shapes if region_holds(p, x, y)]


def regions_of(con) -> Regions:
    return Regions(con.sql("SELECT NULLIF(trim(the_geom), ''), NULLIF(trim(region_nam), '') "
                           "FROM planning_regions").fetchall())


def windows(t: dt.datetime):
    """(start, end) of the 10-second windows starting every 8 seconds that hold ``t``."""
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    us = (t - EPOCH) // dt.timedelta(microseconds=1)
    start = us - us % 8_000_000
    starts = [start] + ([start - 8_000_000] if us % 8_000_000 < 2_000_000 else [])
    return [(EPOCH + dt.timedelta(microseconds=s), EPOCH + dt.timedelta(microseconds=s + 10_000_000))
            for s in starts]
