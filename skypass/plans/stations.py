"""Visibility windows between ground stations and satellites.

A station's visibility area is a spherical cap that widens with satellite altitude. Stations are indexed by the altitude
shells and direction cells that their caps intersect, so each sample is tested only against candidate stations.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skypass.columns import POSITION_COLS, RECORD_COLS, RECORD_KEY_COLS
from skypass.functions.earth import (
    is_valid_lat_lon,
    geodetic_to_earth_fixed,
    to_earth_fixed,
    zenith,
)
from skypass.functions.scalars import clamp, is_finite
from skypass.functions.vectors import (
    dot,
    subtract,
    alias_components,
    norm,
    unit,
    vector,
)
from skypass.operators.cells import get_cell_id, explode_ball_cells
from skypass.operators.ephemeris import trajectory
from skypass.operators.joins import lookup_join
from skypass.operators.runs import group_consecutive_ticks
from skypass.operators.timegrid import TimeGrid
from skypass.plans import standard
from skypass.sources.tables import read_table

_SITE_COLS = ("site_x_km", "site_y_km", "site_z_km")
_ZENITH_COLS = ("up_x", "up_y", "up_z")
_RADIAL_COLS = ("outward_x", "outward_y", "outward_z")

# Outer radius of each shell, and the edge length of a direction cell on the unit sphere.
_SHELLS_KM = (7_000.0, 7_400.0, 8_000.0, 10_000.0, math.inf)
_CELL_SIZE = 0.25


def _finite_or_zero(col_name: str) -> Column:
    return F.when(is_finite(F.col(col_name)), F.col(col_name)).otherwise(0.0)


def _build_station_index(stations: DataFrame) -> DataFrame:
    sites = stations.where(is_valid_lat_lon()).select(
        "station_id",
        _finite_or_zero("min_elevation_deg").alias("min_elevation_deg"),
        *alias_components(
            geodetic_to_earth_fixed("lat_deg", "lon_deg", _finite_or_zero("alt_km")),
            _SITE_COLS,
        ),
        *alias_components(zenith("lat_deg", "lon_deg"), _ZENITH_COLS),
        F.posexplode(F.lit(list(_SHELLS_KM))).alias("shell", "shell_km"),
    )
    # The cap is centred on the geocentric radial direction, which differs slightly from the station's zenith.
    sites = sites.select(
        "*",
        *alias_components(
            [F.coalesce(c, F.lit(0.0)) for c in unit(vector(_SITE_COLS))], _RADIAL_COLS
        ),
    )
    zenith_offset = (
        F.acos(clamp(dot(vector(_RADIAL_COLS), vector(_ZENITH_COLS)), -1, 1)) + 1e-6
    )
    min_elevation = clamp(
        F.radians("min_elevation_deg") - zenith_offset, -math.pi / 2, math.pi / 2
    )
    cap_angle = (
        F.acos(
            clamp(
                norm(vector(_SITE_COLS)) * F.cos(min_elevation) / F.col("shell_km"),
                -1,
                1,
            )
        )
        - min_elevation
    )
    caps = sites.withColumn("chord", 2 * F.sin(clamp(cap_angle, 0, math.pi) / 2))
    return explode_ball_cells(
        caps, vector(_RADIAL_COLS), F.col("chord"), _CELL_SIZE
    ).drop("shell_km", "chord", *_RADIAL_COLS)


def find_visible_samples(samples: DataFrame, stations: DataFrame) -> DataFrame:
    """Return one row per sample and station it is visible from, with ``elevation_deg`` and ``range_km``."""
    position = vector(POSITION_COLS)
    earth_fixed = samples.select(
        *RECORD_COLS,
        "tick",
        norm(position).alias("r"),
        *alias_components(to_earth_fixed(position, "ts"), POSITION_COLS),
    )
    shell = sum((F.col("r") > radius).cast("int") for radius in _SHELLS_KM[:-1])
    cell = get_cell_id([component / F.col("r") for component in position], _CELL_SIZE)
    keyed_samples = earth_fixed.withColumns(
        {"shell": F.coalesce(shell, F.lit(0)), "cell": cell}
    )

    line_of_sight = subtract(position, vector(_SITE_COLS))
    sin_elevation = F.try_divide(
        dot(line_of_sight, vector(_ZENITH_COLS)), F.col("range_km")
    )
    return (
        lookup_join(
            keyed_samples,
            _build_station_index(stations),
            ["shell", "cell"],
            salt=POSITION_COLS,
        )
        .withColumn("range_km", norm(line_of_sight))
        .withColumn("elevation_deg", F.degrees(F.asin(clamp(sin_elevation, -1, 1))))
        .where("elevation_deg >= min_elevation_deg")
    )


def find_contact_windows(
    orbits: DataFrame, grid: TimeGrid, stations: DataFrame
) -> DataFrame:
    """Return one row per run of consecutive ticks in which a record is at or above a station's minimum elevation."""
    runs = group_consecutive_ticks(
        find_visible_samples(trajectory(orbits, grid), stations),
        ["sat_id", "station_id", *RECORD_KEY_COLS],
        F.max("elevation_deg").alias("max_elevation_deg"),
        F.min("range_km").alias("min_range_km"),
    )
    return runs.select(
        "station_id",
        *RECORD_COLS,
        grid.ts(F.col("first_tick")).alias("rise_ts"),
        grid.ts(F.col("last_tick")).alias("set_ts"),
        "n_ticks",
        "max_elevation_deg",
        "min_range_km",
    )


def station_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day's contact windows for each ground station and satellite."""
    stations = read_table(spark, data_dir, "ground_stations")
    return find_contact_windows(
        standard.load_catalog_orbits(spark, data_dir), standard.DAY_PLAN, stations
    )
