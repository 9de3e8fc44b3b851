"""Grid-cell keys by which everything within some km of a point can be found with an equi-join.

* latitude bands of height ``h`` a little over ``2 * max_km`` of latitude, so any
  pair within range is at most half a band apart;
* longitude cells whose width depends on the band: half the width of a cell in band
  ``c`` is at least the largest longitude gap two points within range can have anywhere
  in bands ``c-1 .. c+1`` (it grows towards the poles; near a pole a band is a
  single cell). Cells wrap at the date line.

Subjects carry their one home key; neighbours go to the 2 x 2 keys nearest to them (fewer
near the poles). Exact distances are measured where they meet.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearth.functions.geo import EARTH_RADIUS_KM

KM_PER_DEGREE = EARTH_RADIUS_KM * math.pi / 180.0
_SAFETY = 1.001


def _band_height(max_km: float) -> float:
    return 2 * max_km / KM_PER_DEGREE * _SAFETY


def _cells_in_band(band: Column, max_km: float) -> Column:
    """Number of longitude cells of a band (cells are 360 / n degrees wide)."""
    h = _band_height(max_km)
    edge = F.least(F.greatest(F.abs((band - 1) * h), F.abs((band + 2) * h)), F.lit(90.0))
    s = math.sin(min(max_km / EARTH_RADIUS_KM, math.pi / 2))
    ratio = F.lit(s) / F.cos(F.radians(edge))
    gap = F.when(ratio >= 1.0, F.lit(360.0)).otherwise(F.degrees(2 * F.asin(ratio)) * _SAFETY)
    return F.greatest(F.floor(F.lit(360.0) / gap), F.lit(1)).cast("long")


def _cell(lon: Column, band: Column, max_km: float, shift: float = 0.0) -> Column:
    """The cell of a longitude, moved by a share of the cell's width."""
    n = _cells_in_band(band, max_km)
    return F.pmod(F.floor((lon + 180.0) / (F.lit(360.0) / n) + shift).cast("long"), n)


def _band(lat: Column, max_km: float, shift: float = 0.0) -> Column:
    return F.floor(lat / _band_height(max_km) + shift).cast("long")


def home_key(lat: Column, lon: Column, max_km: float) -> Column:
    band = _band(lat, max_km)
    return F.struct(band.alias("band"), _cell(lon, band, max_km).alias("cell"))


def around_keys(lat: Column, lon: Column, max_km: float) -> Column:
    """The distinct (band, cell) home keys of every point that can lie within range."""
    bands = F.array(*[_band(lat, max_km, shift) for shift in (-0.5, 0.5)])
    cells = lambda band: F.array(*[F.struct(band.alias("band"), _cell(lon, band, max_km, shift).alias("cell"))
                                   for shift in (-0.5, 0.5)])
    return F.array_distinct(F.flatten(F.transform(bands, cells)))
