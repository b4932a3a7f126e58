"""Geospatial column expressions.

All of these are built from native Spark expressions, so they run inside
whole-stage code generation and can be used in filters, joins and SQL.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Mean Earth radius (km) of the great-circle formula.
EARTH_RADIUS_KM = 6371.0088
# Kilometres per degree of the flat-earth distance.
PLANAR_KM_PER_DEGREE = 110.25

# City bounding box and grid of the taxi jobs: 250 columns of 0.0014 degrees
# of longitude from the west edge, 400 rows of 0.00125 degrees of latitude
# from the north edge.
LON_WEST, LON_EAST = -74.05, -73.7
LAT_SOUTH, LAT_NORTH = 40.5, 41.0
CELL_DLON, CELL_DLAT = 0.0014, 0.00125
GRID_COLUMNS, GRID_ROWS = 250, 400


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dlat = p2 - p1
    dlon = F.radians(_c(lon2)) - F.radians(_c(lon1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(EARTH_RADIUS_KM) * 2 * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def planar_km(lat1, lon1, lat2, lon2) -> Column:
    """Flat-earth distance; the longitude difference is scaled by cos(lat2)."""
    dlat = _c(lat1) - _c(lat2)
    dlon = (_c(lon1) - _c(lon2)) * F.cos(F.radians(_c(lat2)))
    return F.lit(PLANAR_KM_PER_DEGREE) * F.sqrt(dlat * dlat + dlon * dlon)


def heading_angle(lat1, lon1, lat2, lon2) -> Column:
    """Integer heading 0..359 from point 1 to point 2 (atan2 of the latitude
    difference over the cos(lat1)-scaled longitude difference, truncated, +179)."""
    dy = _c(lat2) - _c(lat1)
    dx = (_c(lon2) - _c(lon1)) * F.cos(F.radians(_c(lat1)))
    return (F.degrees(F.atan2(dy, dx)).cast("int") + 179)


def sector(angle: Column) -> Column:
    """One of eight 45-degree sectors."""
    return F.floor(angle / 45).cast("int")


def valid_coord(c) -> Column:
    c = _c(c)
    return c.isNotNull() & ~F.isnan(c)


def in_box(lon, lat) -> Column:
    """Point inside the city box, edges inside; null and NaN are outside."""
    lon, lat = _c(lon), _c(lat)
    return (valid_coord(lon) & valid_coord(lat)
            & lon.between(LON_WEST, LON_EAST) & lat.between(LAT_SOUTH, LAT_NORTH))


def grid_x(lon) -> Column:
    x = F.floor((_c(lon) - F.lit(LON_WEST)) / CELL_DLON)
    return F.least(F.greatest(x, F.lit(0)), F.lit(GRID_COLUMNS - 1)).cast("int")


def grid_y(lat) -> Column:
    y = F.floor((F.lit(LAT_NORTH) - _c(lat)) / CELL_DLAT)
    return F.least(F.greatest(y, F.lit(0)), F.lit(GRID_ROWS - 1)).cast("int")


def grid_cell(lon, lat) -> Column:
    """Cell id ``x + 250·y`` of a point inside the box, else null."""
    return F.when(in_box(lon, lat), grid_x(lon) + F.lit(GRID_COLUMNS) * grid_y(lat))


def cell_center_lon(cell) -> Column:
    return F.lit(LON_WEST) + (F.pmod(_c(cell), F.lit(GRID_COLUMNS)) + 0.5) * CELL_DLON


def cell_center_lat(cell) -> Column:
    return F.lit(LAT_NORTH) - (F.floor(_c(cell) / GRID_COLUMNS) + 0.5) * CELL_DLAT


def with_route_cells(df: DataFrame, x1: Column, y1: Column, x2: Column, y2: Column) -> DataFrame:
    """One row per cell (``x``, ``y``) whose open interior the segment between
    the centres of cells (x1, y1) and (x2, y2) meets; corner touches excluded.

    Every column of cells that the segment passes becomes a row, then every
    cell of it, so that all arithmetic runs in generated code. It is exact: on
    doubled coordinates, points on cell borders are decided without rounding.
    Fan-out per row is bounded by the grid's width plus height.
    """
    ends = df.select("*", x1.alias("_x1"), y1.alias("_y1"), x2.alias("_x2"), y2.alias("_y2"))
    columns = ends.select("*", F.explode(F.sequence(F.least("_x1", "_x2"), F.greatest("_x1", "_x2"))).alias("x"))
    dx, dy = F.col("_x2") - F.col("_x1"), F.col("_y2") - F.col("_y1")

    def y_at(x2d: Column) -> Column:
        # Exact y at doubled x coordinate x2d: ((2y1+1)·dx + (x2d − 2x1 − 1)·dy) / (2·dx)
        return ((2 * F.col("_y1") + 1) * dx + (x2d - 2 * F.col("_x1") - 1) * dy) / (2 * dx)

    enters = y_at(F.greatest(2 * F.col("x"), 2 * F.least("_x1", "_x2") + 1))
    leaves = y_at(F.least(2 * F.col("x") + 2, 2 * F.greatest("_x1", "_x2") + 1))
    low = F.when(dx == 0, F.least("_y1", "_y2")).otherwise(F.floor(F.least(enters, leaves)).cast("int"))
    high = F.when(dx == 0, F.greatest("_y1", "_y2")).otherwise((F.ceil(F.greatest(enters, leaves)) - 1).cast("int"))
    return columns.select(*df.columns, "x", F.explode(F.sequence(low, high)).alias("y"))


def hex_cell(lat, lon, edge_km: float = 0.5) -> Column:
    """Id of the pointy-top hexagon (edge ``edge_km``) containing a point.

    Points are projected equirectangularly within one-degree latitude bands,
    each scaled by the cosine of its band's middle latitude, then binned in
    axial coordinates with cube rounding. The id is ``band:q:r``.
    """
    lat, lon = _c(lat), _c(lon)
    band = F.floor(lat)
    ref = F.radians(band + 0.5)
    km_per_deg = EARTH_RADIUS_KM * math.pi / 180.0
    x = lon * km_per_deg * F.cos(ref)
    y = lat * km_per_deg
    q = (F.lit(math.sqrt(3) / 3) * x - F.lit(1.0 / 3) * y) / edge_km
    r = (F.lit(2.0 / 3) * y) / edge_km
    s = -q - r
    rq, rr, rs = F.round(q), F.round(r), F.round(s)
    dq, dr, ds = F.abs(rq - q), F.abs(rr - r), F.abs(rs - s)
    fq = F.when((dq > dr) & (dq > ds), -rr - rs).otherwise(rq)
    fr = F.when((dq > dr) & (dq > ds), rr).when(dr > ds, -rq - rs).otherwise(rr)
    return F.concat_ws(":", band.cast("bigint").cast("string"),
                       fq.cast("bigint").cast("string"), fr.cast("bigint").cast("string"))
