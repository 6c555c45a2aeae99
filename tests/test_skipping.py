"""Tests that skipping ticks on fine-grained time grids does not change results."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skypass.operators.overflights import flag_samples, overflights
from skypass.operators.regions import bounding_boxes, create_region_table
from skypass.operators.stretches import StretchIndex
from skypass.operators.timegrid import TimeGrid
from skypass.plans.full_rate import overflight_second_counts
from tests.builders import (
    at,
    corners,
    element_lines,
    reference_states,
    make_record_orbits,
)
from tests.compare import run_sql

# The step does not divide evenly into either a minute or the grid duration.
GRID = TimeGrid.of(at(days=1), step_seconds=0.7, days=0.5)
REGIONS = [
    corners(-30, 45, -100, 20),
    corners(10, 60, 0, 90),
    corners(-50, -10, 179, 400),
    corners(60, 84, -180, -170),
    corners(88, 90, 0, 30),
    corners(-90, -65, -180, 180),
    corners(-5, -4.9, 100, 160),
    corners(95, 99, 0, 10),
]


def make_random_orbits(n):
    rng = random.Random(6)
    return [
        element_lines(
            epoch=at(days=-(10 ** rng.uniform(-1, 3))),
            inclination=rng.choice([rng.uniform(0, 180), rng.uniform(85, 95)]),
            eccentricity=rng.choice([0, 1e-4, 2e-4, 0.002, 0.03, 0.2, 0.45]),
            motion=rng.choice([rng.uniform(6.4, 16.6), rng.uniform(15, 16.6)]),
            bstar=rng.choice([-1, 1, 1]) * 10 ** rng.uniform(-6, -1),
            **{angle: rng.uniform(0, 360) for angle in ("raan", "perigee", "anomaly")},
        )
        for _ in range(n)
    ]


def test_block_distance_bounds_and_failure_flags_hold_for_reference_states(spark):
    pairs = make_random_orbits(1000)
    grid = TimeGrid.of(at(), 20, 0.25)
    stretches = StretchIndex.of(
        make_record_orbits(spark, pairs), grid, deep_space=False
    )
    blocks = (
        stretches.middles(stretches.whole(), 9)
        .join(stretches.index, "stretch")
        .toArrow()
    )
    states = reference_states(
        pairs, [at(seconds=20 * tick) for tick in range(grid.n_ticks)]
    )
    states = states[["n", "lat_deg", "lon_deg"]].assign(
        block=(states.us - grid.start_us) // grid.step_us // 9 * 9
    )
    query = """SELECT always_fails, reach_deg, count(n) AS n_working, max(degrees(acos(least(1,
            sin(radians(b.lat_deg)) * sin(radians(s.lat_deg))
            + cos(radians(b.lat_deg)) * cos(radians(s.lat_deg)) * cos(radians(b.lon_deg - s.lon_deg)))))) AS farthest
        FROM blocks b LEFT JOIN states s ON rec_no = n AND b.block = s.block GROUP BY 1, 2, rec_no, b.block"""
    stats = run_sql(None, query, blocks=blocks, states=pa.table(states)).to_pandas()
    bounded = stats[~stats.always_fails & (stats.reach_deg < 180)]
    assert (
        len(bounded) > 0.3 * len(stats)
        and (bounded.n_working == 9).all()
        and (bounded.farthest <= bounded.reach_deg).all()
    )
    assert (
        stats.always_fails.mean() > 0.2
        and not stats.n_working[stats.always_fails].any()
    )


def deep_space_orbits():
    elements = (
        (0.02, 0, 1.0027),
        (9, 0.001, 1.01),
        (55, 0.01, 2.0056),
        (63.4, 0.72, 2),
        (7, 0.73, 2.3),
        (30, 0.8, 2.5),
    )
    return [
        element_lines(
            epoch=at(days=-40.3 * k),
            inclination=incl,
            eccentricity=e,
            motion=mean_motion,
            anomaly=70 * k,
        )
        for incl, e, mean_motion in elements
        for k in range(5)
    ]


def hit_checksums(orbits, grid, boxes, deep_space):
    hits = overflights(orbits, grid, boxes, deep_space=deep_space)
    return hits.groupBy("rec_no").agg(F.count("*"), F.bit_xor(F.xxhash64("ts", "x_km")))


def test_most_ticks_are_skipped_and_all_are_accounted_for(spark):
    orbits = make_record_orbits(
        spark, [element_lines(raan=12 * k) for k in range(30)] + deep_space_orbits()
    )
    grid = TimeGrid.of(at(), 0.1, 5)
    boxes = bounding_boxes(create_region_table(spark, REGIONS[:1]))
    samples = flag_samples(orbits, grid, boxes, deep_space=True, every_hit=False)
    counts_by_model = (
        samples.groupBy("model").agg(F.count("*"), F.sum("stands_for")).collect()
    )
    assert len(counts_by_model) == 2
    for model, n_evaluated, n_covered in counts_by_model:
        # Ticks cannot be skipped for a satellite that stays near a region boundary.
        max_fraction = {"near_earth": 0.05, "deep_space": 0.1}[model]
        assert n_covered == 30 * grid.n_ticks and n_evaluated < max_fraction * n_covered
