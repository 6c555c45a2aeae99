"""Earth shape, gravity and rotation. Orbits use WGS72, to which TLEs are fitted; geodetic coordinates use WGS84."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from skypass.functions.time import sidereal_degrees
from skypass.functions.vectors import Vector

# WGS72: equatorial radius (km), gravitational parameter (km^3/s^2) and zonal harmonics.
WGS72_RADIUS_KM = 6378.135
WGS72_MU = 398600.8
J2 = 0.001082616
J3 = -0.00000253881
J4 = -0.00000165597

SURFACE_GRAVITY_KMS2 = WGS72_MU / WGS72_RADIUS_KM**2

# WGS84 ellipsoid: equatorial radius (km), flattening and squared eccentricity.
WGS84_RADIUS_KM = 6378.137
WGS84_FLATTENING = 1 / 298.257223563
WGS84_E2 = WGS84_FLATTENING * (2 - WGS84_FLATTENING)


def _rotate_about_z(position: Vector, angle_deg: Column) -> Vector:
    x, y, z = position
    angle_rad = F.radians(angle_deg)
    cos, sin = F.cos(angle_rad), F.sin(angle_rad)
    return [x * cos - y * sin, y * cos + x * sin, z]


def to_earth_fixed(teme: Vector, ts: str) -> Vector:
    """Convert an inertial (TEME) position to the Earth-fixed frame."""
    return _rotate_about_z(teme, -sidereal_degrees(ts))


def to_inertial(earth_fixed: Vector, ts: str) -> Vector:
    """Convert an Earth-fixed position to the inertial (TEME) frame."""
    return _rotate_about_z(earth_fixed, sidereal_degrees(ts))


def zenith(lat_deg: Column | str, lon_deg: Column | str) -> Vector:
    """Return the Earth-fixed zenith (local up) unit vector at a location."""
    lat, lon = F.radians(lat_deg), F.radians(lon_deg)
    return [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]


def geodetic_to_earth_fixed(
    lat_deg: Column | str, lon_deg: Column | str, alt_km: Column | float = 0.0
) -> Vector:
    """Convert geodetic coordinates to an Earth-fixed position."""
    x, y, z = zenith(lat_deg, lon_deg)
    normal_km = WGS84_RADIUS_KM / F.sqrt(1 - WGS84_E2 * z * z)
    return [
        (normal_km + alt_km) * x,
        (normal_km + alt_km) * y,
        (normal_km * (1 - WGS84_E2) + alt_km) * z,
    ]


def is_valid_lat_lon() -> Column:
    """Check whether ``lat_deg`` and ``lon_deg`` are in range. Never true for null or NaN."""
    return F.col("lat_deg").between(-90, 90) & F.col("lon_deg").between(-180, 180)


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Compute the haversine distance on a sphere with the WGS84 equatorial radius."""
    sin_half_dlat = F.sin(F.radians(lat_b - lat_a) / 2)
    sin_half_dlon = F.sin(F.radians(lon_b - lon_a) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(lat_a))
        * F.cos(F.radians(lat_b))
        * sin_half_dlon
        * sin_half_dlon
    )
    return (
        2 * WGS84_RADIUS_KM * F.atan2(F.sqrt(haversine), F.sqrt(F.abs(1 - haversine)))
    )


def axis_km() -> Column:
    """Compute the semi-major axis from ``mean_motion_rev_day`` by Kepler's third law. Null if the mean motion is 0."""
    radians_per_second = F.col("mean_motion_rev_day") * (2 * math.pi / 86400)
    return F.cbrt(
        F.try_divide(F.lit(WGS72_MU), radians_per_second * radians_per_second)
    )


def perigee_km() -> Column:
    """Compute the perigee altitude above the equatorial radius."""
    return axis_km() * (1 - F.col("eccentricity")) - WGS72_RADIUS_KM


def apogee_km() -> Column:
    """Compute the apogee altitude above the equatorial radius."""
    return axis_km() * (1 + F.col("eccentricity")) - WGS72_RADIUS_KM
