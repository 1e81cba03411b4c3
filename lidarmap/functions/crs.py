"""Coordinate reference systems as Spark column expressions.

Supported codes: geographic WGS84 (4326), Web Mercator (3857), and UTM: WGS84
north (326zz) and south (327zz), NAD83 north (269zz, treated as WGS84, with no
datum shift). UTM is inverted with the Krueger series of the transverse
Mercator projection (Karney 2011), which is accurate to well under a
millimetre within a zone. All of it runs JVM-side.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lidarmap.functions.grid import mercator_x, mercator_y

WGS84 = 4326
WEB_MERCATOR = 3857

# WGS84 ellipsoid and the UTM projection constants.
SEMI_MAJOR = 6378137.0
FLATTENING = 1 / 298.257223563
UTM_SCALE = 0.9996
UTM_FALSE_EASTING = 500000.0
UTM_FALSE_NORTHING_SOUTH = 10000000.0

_N = FLATTENING / (2 - FLATTENING)
# Rectifying radius A of the ellipsoid.
_RECTIFYING = SEMI_MAJOR / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)
# Krueger series coefficients: beta (grid to conformal sphere) and delta
# (conformal latitude to geodetic latitude), to fourth order in n.
_BETA = (
    _N / 2 - 2 * _N**2 / 3 + 37 * _N**3 / 96 - _N**4 / 360,
    _N**2 / 48 + _N**3 / 15 - 437 * _N**4 / 1440,
    17 * _N**3 / 480 - 37 * _N**4 / 840,
    4397 * _N**4 / 161280,
)
_DELTA = (
    2 * _N - 2 * _N**2 / 3 - 2 * _N**3 + 116 * _N**4 / 45,
    7 * _N**2 / 3 - 8 * _N**3 / 5 - 227 * _N**4 / 45,
    56 * _N**3 / 15 - 136 * _N**4 / 35,
    4279 * _N**4 / 630,
)

# Regular expression for the last EPSG authority code of a WKT string.
_WKT_EPSG = r'(?s).*AUTHORITY\["EPSG","(\d+)"\]'


def is_supported(code: Column) -> Column:
    """True for the codes the reprojection handles."""
    return (
        code.isin(WGS84, WEB_MERCATOR)
        | code.between(32601, 32660)
        | code.between(32701, 32760)
        | code.between(26901, 26923)
    )


def resolve_crs(epsg: Column, wkt: Column) -> Column:
    """The file's CRS: the GeoKey code, else the WKT's last EPSG authority; null if unsupported."""
    from_wkt = F.regexp_extract(wkt, _WKT_EPSG, 1)
    code = F.coalesce(epsg.cast("long"), F.nullif(from_wkt, F.lit("")).try_cast("long"))
    return F.when(is_supported(code), code.cast("int"))


def utm_to_lonlat(easting: Column, northing: Column, zone: Column, south: Column) -> tuple[Column, Column]:
    """Inverse UTM on WGS84: grid metres to (longitude, latitude) in degrees."""
    k0a = UTM_SCALE * _RECTIFYING
    xi = (northing - F.when(south, F.lit(UTM_FALSE_NORTHING_SOUTH)).otherwise(F.lit(0.0))) / F.lit(k0a)
    eta = (easting - F.lit(UTM_FALSE_EASTING)) / F.lit(k0a)
    xi_p = xi
    eta_p = eta
    for j, b in enumerate(_BETA, start=1):
        xi_p = xi_p - F.lit(b) * F.sin(F.lit(2.0 * j) * xi) * F.cosh(F.lit(2.0 * j) * eta)
        eta_p = eta_p - F.lit(b) * F.cos(F.lit(2.0 * j) * xi) * F.sinh(F.lit(2.0 * j) * eta)
    chi = F.asin(F.sin(xi_p) / F.cosh(eta_p))
    phi = chi
    for j, d in enumerate(_DELTA, start=1):
        phi = phi + F.lit(d) * F.sin(F.lit(2.0 * j) * chi)
    central = F.radians(zone.cast("double") * 6 - 183)
    lam = central + F.atan2(F.sinh(eta_p), F.cos(xi_p))
    return F.degrees(lam), F.degrees(phi)


def to_web_mercator(x: Column, y: Column, crs: Column) -> tuple[Column, Column]:
    """Reproject coordinates in ``crs`` to Web Mercator metres; unsupported codes give null."""
    zone = crs % 100
    south = crs.between(32701, 32760)
    is_utm = crs.between(32601, 32660) | south | crs.between(26901, 26923)
    lon, lat = utm_to_lonlat(x, y, zone, south)
    mx = (
        F.when(crs == WEB_MERCATOR, x)
        .when(crs == WGS84, mercator_x(x))
        .when(is_utm, mercator_x(lon))
    )
    my = (
        F.when(crs == WEB_MERCATOR, y)
        .when(crs == WGS84, mercator_y(y))
        .when(is_utm, mercator_y(lat))
    )
    return mx, my


def reproject_to_web_mercator(df: DataFrame, x: str = "x", y: str = "y", crs: str = "crs") -> DataFrame:
    """``df`` with columns ``x`` and ``y`` reprojected from ``crs`` to Web Mercator metres.

    Same values as ``to_web_mercator``, computed in stages: each intermediate
    term of the inverse UTM series is its own column and is used more than
    once, so the optimizer keeps it computed once per row. Written as one
    nested expression inside a conditional, the shared terms would be
    evaluated again at every use.
    """
    c = F.col(crs)
    south = c.between(32701, 32760)
    is_utm = c.between(32601, 32660) | south | c.between(26901, 26923)
    k0a = UTM_SCALE * _RECTIFYING
    staged = df.withColumns({
        "_utm": is_utm,
        "_xi": (F.col(y) - F.when(south, F.lit(UTM_FALSE_NORTHING_SOUTH)).otherwise(F.lit(0.0))) / F.lit(k0a),
        "_eta": (F.col(x) - F.lit(UTM_FALSE_EASTING)) / F.lit(k0a),
    })
    xi, eta = F.col("_xi"), F.col("_eta")
    xi_p, eta_p = xi, eta
    for j, b in enumerate(_BETA, start=1):
        xi_p = xi_p - F.lit(b) * F.sin(F.lit(2.0 * j) * xi) * F.cosh(F.lit(2.0 * j) * eta)
        eta_p = eta_p - F.lit(b) * F.cos(F.lit(2.0 * j) * xi) * F.sinh(F.lit(2.0 * j) * eta)
    staged = staged.withColumns({"_xip": xi_p, "_etap": eta_p})
    staged = staged.withColumns({
        "_chi": F.asin(F.sin(F.col("_xip")) / F.cosh(F.col("_etap"))),
        "_dlam": F.atan2(F.sinh(F.col("_etap")), F.cos(F.col("_xip"))),
    })
    chi = F.col("_chi")
    phi = chi
    for j, d in enumerate(_DELTA, start=1):
        phi = phi + F.lit(d) * F.sin(F.lit(2.0 * j) * chi)
    central = F.radians((c % 100).cast("double") * 6 - 183)
    staged = staged.withColumns({"_lon": F.degrees(central + F.col("_dlam")), "_lat": F.degrees(phi)})
    utm = F.col("_utm")
    mx = F.when(c == WEB_MERCATOR, F.col(x)).when(c == WGS84, mercator_x(F.col(x))).when(utm, mercator_x(F.col("_lon")))
    my = F.when(c == WEB_MERCATOR, F.col(y)).when(c == WGS84, mercator_y(F.col(y))).when(utm, mercator_y(F.col("_lat")))
    return staged.withColumns({x: mx, y: my}).drop("_utm", "_xi", "_eta", "_xip", "_etap", "_chi", "_dlam", "_lon", "_lat")


def lonlat_to_utm(lon_deg: float, lat_deg: float, zone: int, south: bool = False) -> tuple[float, float]:
    """Forward UTM of one point (Krueger series); a small helper for writing test files."""
    alpha = (
        _N / 2 - 2 * _N**2 / 3 + 5 * _N**3 / 16 + 41 * _N**4 / 180,
        13 * _N**2 / 48 - 3 * _N**3 / 5 + 557 * _N**4 / 1440,
        61 * _N**3 / 240 - 103 * _N**4 / 140,
        49561 * _N**4 / 161280,
    )
    phi = math.radians(lat_deg)
    dlam = math.radians(lon_deg - (6 * zone - 183))
    c = 2 * math.sqrt(_N) / (1 + _N)
    t = math.sinh(math.atanh(math.sin(phi)) - c * math.atanh(c * math.sin(phi)))
    xi_p = math.atan2(t, math.cos(dlam))
    eta_p = math.atanh(math.sin(dlam) / math.sqrt(1 + t * t))
    xi, eta = xi_p, eta_p
    for j, a in enumerate(alpha, start=1):
        xi += a * math.sin(2 * j * xi_p) * math.cosh(2 * j * eta_p)
        eta += a * math.cos(2 * j * xi_p) * math.sinh(2 * j * eta_p)
    k0a = UTM_SCALE * _RECTIFYING
    return UTM_FALSE_EASTING + k0a * eta, (UTM_FALSE_NORTHING_SOUTH if south else 0.0) + k0a * xi
