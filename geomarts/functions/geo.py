"""Great-circle geometry as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in km used for every distance in the marts.
EARTH_RADIUS_KM = 6371.0

# pi / 180, written out so that every engine multiplies by the same double.
DEG_TO_RAD = 0.017453292519943295


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in km between two points given in degrees.

    ``2R * asin(sqrt(sin^2(dphi/2) + cos(phi1) cos(phi2) sin^2(dlambda/2)))``.
    Rounding can push the asin argument a hair above 1 for antipodal points, so
    it is clamped with ``when`` (``least`` would turn a NULL into 1). Any NULL
    coordinate gives NULL.
    """
    phi1 = _col(lat1) * F.lit(DEG_TO_RAD)
    phi2 = _col(lat2) * F.lit(DEG_TO_RAD)
    s_dphi = F.sin((phi2 - phi1) / F.lit(2.0))
    s_dlam = F.sin((_col(lon2) * F.lit(DEG_TO_RAD) - _col(lon1) * F.lit(DEG_TO_RAD)) / F.lit(2.0))
    a = s_dphi * s_dphi + F.cos(phi1) * F.cos(phi2) * s_dlam * s_dlam
    a = F.when(a > F.lit(1.0), F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(a))


def unit_vector_km(lat, lon, radius_km: float = EARTH_RADIUS_KM) -> tuple[Column, Column, Column]:
    """Cartesian position (x, y, z) in km of a point on the sphere.

    Straight-line (chord) distance never exceeds the great-circle distance, so
    a cube grid over these coordinates finds every pair within a radius
    without special cases at the poles or the antimeridian.
    """
    phi = _col(lat) * F.lit(DEG_TO_RAD)
    lam = _col(lon) * F.lit(DEG_TO_RAD)
    r = F.lit(radius_km)
    return r * F.cos(phi) * F.cos(lam), r * F.cos(phi) * F.sin(lam), r * F.sin(phi)
