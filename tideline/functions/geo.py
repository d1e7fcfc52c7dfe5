"""Great-circle distance and a latitude-banded grid for proximity joins.

The grid makes "within R km" an equi-join: each point falls into one cell; a
probe expands to the block of cells around it (usually 3 x 3).  Cells are R km tall, and
each latitude band's cells are at least R km wide at the band's poleward edge,
so every point within R km of a probe lies in the few cells around it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = math.pi * EARTH_RADIUS_KM / 180.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius: float = EARTH_RADIUS_KM) -> Column:
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * radius) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def _band_height_deg(radius_km: float | Column) -> Column:
    return F.least(F.lit(180.0), F.lit(radius_km) / KM_PER_DEGREE)


def _band(lat: Column, h: Column) -> Column:
    return F.floor((lat + F.lit(90.0)) / h).cast("long")


def _cell_width_deg(band: Column, h: Column) -> Column:
    lo = band * h - F.lit(90.0)
    hi = lo + h
    edge = F.least(F.greatest(F.abs(lo), F.abs(hi)), F.lit(89.9))
    return F.least(F.lit(360.0), h / F.cos(F.radians(edge)))


def grid_cell(lat: Column, lon: Column, radius_km: float | Column) -> Column:
    """The (band, cell) key of a point, as a struct."""
    h = _band_height_deg(radius_km)
    band = _band(lat, h)
    width = _cell_width_deg(band, h)
    return F.struct(band.alias("band"), F.floor((lon + F.lit(180.0)) / width).cast("long").alias("cell"))


def _keyed_by_band(band: Column):
    def key(cell: Column) -> Column:
        return F.struct(band.alias("band"), cell.alias("cell"))
    return key


def neighbor_cells(lat: Column, lon: Column, radius_km: float | Column) -> Column:
    """Array of the (band, cell) keys that can hold a point within ``radius_km``.

    Bands b-1..b+1; in each, the cells covering lon +/- the widest longitude span
    of ``radius_km`` over those bands, on both sides of the date line.
    """
    h = _band_height_deg(radius_km)
    band = _band(lat, h)
    span = F.greatest(_cell_width_deg(band - 1, h), _cell_width_deg(band, h), _cell_width_deg(band + 1, h))
    parts = []
    for db in (-1, 0, 1):
        b = band + F.lit(db)
        width = _cell_width_deg(b, h)
        east = lon + F.lit(180.0)
        cell = lambda degrees, width=width: F.floor(F.least(F.greatest(degrees, F.lit(0.0)), F.lit(360.0)) / width).cast("long")
        none = F.array().cast("array<bigint>")
        cells = F.concat(F.sequence(cell(east - span), cell(east + span)),
                         F.when(east < span, F.sequence(cell(east - span + 360), cell(F.lit(360.0)))).otherwise(none),
                         F.when(east + span > 360, F.sequence(cell(F.lit(0.0)), cell(east + span - 360))).otherwise(none))
        parts.append(F.transform(F.array_distinct(cells), _keyed_by_band(b)))
    return F.array_distinct(F.flatten(F.array(*parts)))
