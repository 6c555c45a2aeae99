"""Planar latitude-longitude region geometry. Uses only the first four corners and does not wrap at the antimeridian."""

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import combinations
from typing import NamedTuple, Self

from pyspark.sql import Column
from pyspark.sql import functions as F

from skypass.columns import BBOX_COLS
from skypass.functions.scalars import is_finite

NUM_CORNERS = 4

Corners = Sequence[tuple[float, float]]


class BoundingBox(NamedTuple):
    """Latitude and longitude bounds in degrees, as numbers or columns."""

    min_lat: Column | float
    max_lat: Column | float
    min_lon: Column | float
    max_lon: Column | float

    @classmethod
    def around(cls, corners: Corners) -> Self:
        """Build the bounding box of a region given as (lat, lon) pairs."""
        lats, lons = zip(*corners[:NUM_CORNERS], strict=True)
        return cls(min(lats), max(lats), min(lons), max(lons))

    def holds(self, lat: Column, lon: Column) -> Column:
        """Check whether the box contains a point, boundary included. Never true for null or NaN."""
        return lat.between(self.min_lat, self.max_lat) & lon.between(
            self.min_lon, self.max_lon
        )

    def meets(self, other: Self) -> Column:
        """Check whether two boxes intersect, boundaries included."""
        lat_overlaps = (other.min_lat <= self.max_lat) & (other.max_lat >= self.min_lat)
        return (
            lat_overlaps
            & (other.min_lon <= self.max_lon)
            & (other.max_lon >= self.min_lon)
        )


def region_status(corners: Column) -> Column:
    """Return a region's validation status: ``ok``, ``too_few_corners`` or ``bad_corner``."""
    all_finite = F.forall(
        F.slice(corners, 1, NUM_CORNERS),
        lambda corner: is_finite(corner.lat) & is_finite(corner.lon),
    )
    return (
        F.when(corners.isNull() | (F.size(corners) < NUM_CORNERS), "too_few_corners")
        .when(all_finite, "ok")
        .otherwise("bad_corner")
    )


def envelope(corners: Column) -> Column:
    """Return the bounding box of a valid region as a struct."""
    vertices = F.slice(corners, 1, NUM_CORNERS)
    bounds = (
        F.array_min(vertices.lat),
        F.array_max(vertices.lat),
        F.array_min(vertices.lon),
        F.array_max(vertices.lon),
    )
    return F.struct(
        *(bound.alias(name) for bound, name in zip(bounds, BBOX_COLS, strict=True))
    )


def convex_hull_contains(corners: Column, lat: Column, lon: Column) -> Column:
    """Check whether a point in the region's bounding box is also in the corners' convex hull, boundary included.

    This is a separating axis test. Along the normal of the line through any two corners, the hull's extent is set by
    that line and the other two corners, and every hull edge lies on such a line. Testing all six lines is independent
    of corner order and handles degenerate hulls (triangles, segments and points).
    """
    points = [
        (F.get(corners, i).lat, F.get(corners, i).lon) for i in range(NUM_CORNERS)
    ]
    conditions, zero = [], F.lit(0.0)
    for i, j in combinations(range(NUM_CORNERS), 2):
        (lat0, lon0), (lat1, lon1) = points[i], points[j]
        dlat, dlon = lat1 - lat0, lon1 - lon0
        other_corners = [points[k] for k in range(NUM_CORNERS) if k not in (i, j)]
        offset, *corner_offsets = (
            dlon * (y - lat0) - dlat * (x - lon0)
            for y, x in [(lat, lon), *other_corners]
        )
        # Extreme out-of-range corners can overflow the offset to NaN, which must not exclude the point.
        conditions.append(
            F.nanvl(offset, zero).between(
                F.least(zero, *corner_offsets), F.greatest(zero, *corner_offsets)
            )
        )
    return reduce(operator.and_, conditions)
