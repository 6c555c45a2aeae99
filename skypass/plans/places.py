"""Spatial queries on user-submitted locations and timestamps."""

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skypass.columns import ELEMENT_COLS, POSITION_COLS, RECORD_COLS, RECORD_KEY_COLS
from skypass.functions.earth import (
    WGS84_RADIUS_KM,
    is_valid_lat_lon,
    geodetic_to_earth_fixed,
    to_inertial,
)
from skypass.functions.shapes import BoundingBox
from skypass.functions.time import MICROS_PER_DAY, MICROS_PER_MINUTE, period_start
from skypass.functions.vectors import distance, alias_components, vector
from skypass.operators.cells import get_cell_id, explode_ball_cells, get_bucket_key
from skypass.operators.drift import near_earth_bounds
from skypass.operators.ephemeris import (
    ephemeris_at,
    prepare_orbits_at,
    filter_successful,
)
from skypass.operators.geodesy import with_geodetic
from skypass.operators.joins import lookup_join, skew_join
from skypass.operators.partitioning import split_into_batches
from skypass.operators.regions import filter_in_any_region, in_box
from skypass.plans import standard
from skypass.sources.scratch import materialize
from skypass.sources.tables import read_table

_QUERY_KEY = ["instant", "lat_deg", "lon_deg"]
_QUERY_POSITION_COLS = ("place_x_km", "place_y_km", "place_z_km")
_SUBPOINT_COLS = ("foot_x_km", "foot_y_km", "foot_z_km")

# The expected number of satellites within the first search radius, and its growth factor for each subsequent radius.
_FIRST_CROWD, _CROWD_GROWTH = 4, 16
_HEIGHT_BINS = 2000

# Search radii affect only performance, not results, so sampling altitudes at this many instants is enough to choose them.
_SAMPLE_INSTANTS = 16

# A batch of this size can be broadcast, so the join runs in the tasks that propagate the satellites.
_QUERIES_PER_BATCH = 400_000

# Each minute's queries are hashed into buckets for batching, sized so that a full batch holds at least this many.
_BUCKETS_PER_BATCH = 64

_QUERIES_PER_TILE = 4096
_POINTS_PER_TILE = 100_000


def _with_min_altitude(orbits: DataFrame, queries: DataFrame) -> DataFrame:
    """Return the near-Earth orbits with ``least_km``, a lower bound on their altitude over all queried days."""
    days = queries.select(period_start("instant", MICROS_PER_DAY).alias("instant"))
    orbits_at_noon = prepare_orbits_at(
        orbits.withColumn("orbit", F.struct(*ELEMENT_COLS)),
        days,
        RECORD_KEY_COLS,
        samples_each=2,
    ).selectExpr(
        "*",
        f"{MICROS_PER_DAY // 2}L AS reach_us",
        "timestamp_micros(unix_micros(instant) + reach_us) AS ts",
    )
    min_altitude_km = F.min(F.nanvl("floor_km", F.lit(0.0))) - WGS84_RADIUS_KM
    bounded = (
        near_earth_bounds(orbits_at_noon)
        .groupBy(*RECORD_COLS, "orbit")
        .agg(min_altitude_km.alias("least_km"))
    )
    return bounded.select(*RECORD_COLS, "orbit.*", "least_km")


def _propagate_candidates(
    orbits: DataFrame, queries: DataFrame, radius_km: float
) -> DataFrame:
    """Propagate to each queried instant, keeping the satellites whose ``height_km`` is at most ``radius_km``."""
    states = ephemeris_at(
        orbits.where(F.col("least_km") <= radius_km).drop("least_km"),
        queries,
        state=POSITION_COLS,
    )
    # The ellipsoid is identical in any frame that shares its polar axis, so no frame rotation is needed.
    candidates = with_geodetic(filter_successful(states), "ecef").where(
        F.col("alt_km") <= radius_km
    )
    return candidates.select(
        "ts",
        *RECORD_COLS,
        *POSITION_COLS,
        "lat_deg",
        "lon_deg",
        F.col("alt_km").alias("height_km"),
    )


def _plan_search_radii(
    positions: DataFrame, n_instants: int, max_range_km: float
) -> list[tuple[float, float]]:
    """Choose ascending search radii from a histogram of satellite altitudes, each paired with a suitable cell size.

    A satellite at altitude h is within range r of a fraction (r^2 - h^2) / 4R(R + h) of a sphere of radius R.
    """
    bin_km = max_range_km / _HEIGHT_BINS
    histogram = (
        positions.groupBy(F.floor(F.abs("height_km") / bin_km).alias("bin"))
        .count()
        .toArrow()
    )
    heights = histogram["bin"].to_numpy() * bin_km
    counts = histogram["count"].to_numpy() / max(n_instants, 1)
    radii = np.linspace(bin_km, max_range_km, _HEIGHT_BINS)
    footprints = np.maximum(radii[:, None] ** 2 - heights**2, 0)
    expected_counts = footprints @ (
        counts / (4 * WGS84_RADIUS_KM * (WGS84_RADIUS_KM + heights))
    )
    cell_sizes = (
        2 * np.sqrt(footprints @ counts / np.maximum((footprints > 0) @ counts, 1e-9))
        + bin_km
    )

    radius_indices = {_HEIGHT_BINS - 1}
    target_count = _FIRST_CROWD
    while target_count * 4 < expected_counts[-1]:
        radius_indices.add(np.searchsorted(expected_counts, target_count))
        target_count *= _CROWD_GROWTH
    return [(float(radii[i]), float(cell_sizes[i])) for i in sorted(radius_indices)]


def _find_nearest_within(
    queries: DataFrame, orbits: DataFrame, radius_km: float, cell_km: float
) -> DataFrame:
    """Return the nearest record for each query that has one within ``radius_km``.

    The Earth is convex, so a satellite at altitude h is within range r only of locations within sqrt(r^2 - h^2) of its
    subpoint. Each satellite is exploded to the cells covering that footprint. Each query location is rotated into the
    satellites' frame and joined on its own cell.
    """
    locations = queries.select(
        *_QUERY_KEY,
        *alias_components(
            to_inertial(geodetic_to_earth_fixed("lat_deg", "lon_deg"), "instant"),
            _QUERY_POSITION_COLS,
        ),
    )
    locations = locations.withColumn(
        "venue",
        get_bucket_key(get_cell_id(vector(_QUERY_POSITION_COLS), cell_km), "instant"),
    )
    footprint_km = (F.sqrt(radius_km**2 - F.col("height_km") ** 2) + 0.01).alias(
        "footprint_km"
    )
    candidates = _propagate_candidates(orbits, queries, radius_km).select(
        "ts",
        *RECORD_COLS,
        *POSITION_COLS,
        *alias_components(
            geodetic_to_earth_fixed("lat_deg", "lon_deg"), _SUBPOINT_COLS
        ),
        footprint_km,
    )
    candidates = explode_ball_cells(
        candidates, vector(_SUBPOINT_COLS), F.col("footprint_km"), cell_km
    )
    candidates = candidates.select(
        get_bucket_key("cell", "ts").alias("venue"), "ts", *RECORD_COLS, *POSITION_COLS
    )
    same_time = F.col("ts").between(F.col("instant"), F.col("instant"))
    skew_options = {
        "by": _QUERY_KEY,
        "tile_rows": _QUERIES_PER_TILE,
        "dealt_rows": queries.count(),
    }
    return (
        skew_join(locations, candidates, ["venue"], condition=same_time, **skew_options)
        .withColumn(
            "range_km", distance(vector(_QUERY_POSITION_COLS), vector(POSITION_COLS))
        )
        .where(F.col("range_km") <= radius_km)
        .groupBy(*_QUERY_KEY)
        .agg(F.min(F.struct("range_km", *RECORD_COLS)).alias("nearest"))
    )


def _split_into_batches(queries: DataFrame, n_queries: int) -> list[DataFrame]:
    """Split queries into even batches, keeping each minute's queries together unless that would skew a batch."""
    if n_queries <= _QUERIES_PER_BATCH:
        return [queries]
    n_buckets = F.ceil(F.count("*") * _BUCKETS_PER_BATCH / _QUERIES_PER_BATCH).alias(
        "n_lots"
    )
    with_bucket_counts = lookup_join(
        queries, queries.groupBy("instant").agg(n_buckets), ["instant"], salt=_QUERY_KEY
    )
    bucketed = materialize(
        with_bucket_counts.select(
            *_QUERY_KEY, F.pmod(F.hash(*_QUERY_KEY), "n_lots").alias("lot")
        ),
        "questions",
    )
    return [
        batch.drop("lot")
        for batch in split_into_batches(
            bucketed, ["instant", "lot"], n_queries, _QUERIES_PER_BATCH
        )
    ]


def find_nearest_satellites(
    points: DataFrame, orbits: DataFrame, max_range_km: float
) -> DataFrame:
    """Find the nearest record to each valid point at the start of its minute, with nulls if none is within range.

    Queries and orbits are deduplicated first. Of identical orbits only the first record, which wins every tie, is
    propagated. The search starts with a small radius and expands only for unmatched queries. Each pass propagates only
    the orbits low enough to be within its radius, to the minutes of those queries, and positions are never materialized.
    """
    minute = period_start("ts", MICROS_PER_MINUTE).alias("instant")
    points = points.where(F.col("ts").isNotNull() & is_valid_lat_lon()).select(
        "point_id", minute, "lat_deg", "lon_deg"
    )
    distinct_orbits = orbits.groupBy(*ELEMENT_COLS).agg(
        F.min(F.struct(*RECORD_COLS)).alias("first")
    )
    orbits = materialize(
        distinct_orbits.select("first.*", *ELEMENT_COLS), "distinct-orbits"
    )
    queries = materialize(points.select(*_QUERY_KEY).distinct(), "questions")
    orbits = materialize(_with_min_altitude(orbits, queries), "bounded-orbits")
    sample_instants = (
        queries.select("instant")
        .distinct()
        .orderBy(F.hash("instant"))
        .limit(_SAMPLE_INSTANTS)
    )
    sample_instants = materialize(sample_instants, "trial-instants")

    matches_by_radius = []
    for radius_km, cell_km in _plan_search_radii(
        _propagate_candidates(orbits, sample_instants, max_range_km),
        sample_instants.count(),
        max_range_km,
    ):
        if matches_by_radius:
            queries = materialize(
                queries.join(matches_by_radius[-1], _QUERY_KEY, "left_anti"),
                "questions",
            )
        if not (n_unmatched := queries.count()) and matches_by_radius:
            break
        batches = _split_into_batches(queries, n_unmatched)
        batch_matches = [
            materialize(
                _find_nearest_within(batch, orbits, radius_km, cell_km), "answers"
            )
            for batch in batches
        ]
        matches_by_radius.append(reduce(DataFrame.unionByName, batch_matches))

    matches = reduce(DataFrame.unionByName, matches_by_radius)
    joined = skew_join(
        points,
        matches,
        _QUERY_KEY,
        by=["point_id"],
        tile_rows=_POINTS_PER_TILE,
        how="left",
    )
    nearest_cols = (f"nearest.{name}" for name in (*RECORD_COLS, "range_km"))
    return joined.select("point_id", F.col("instant").alias("tick_ts"), *nearest_cols)


def points_in_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the submitted points within latitude -30 to 70 and longitude -150 to 100, inclusive."""
    return in_box(
        read_table(spark, data_dir, "ground_points"), BoundingBox(-30, 70, -150, 100)
    )


def points_in_any_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the submitted points that lie in at least one watched region, each only once."""
    return filter_in_any_region(
        read_table(spark, data_dir, "ground_points"),
        standard.load_watch_boxes(spark, data_dir),
    )


def nearest_satellite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest satellite within 2,000 km for each submitted location and time."""
    points = read_table(spark, data_dir, "ground_points")
    return find_nearest_satellites(
        points, standard.load_catalog_orbits(spark, data_dir), max_range_km=2000
    )
