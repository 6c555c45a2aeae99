"""Tests that the orbit models' bounds around a sample hold under dense sampling."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skypass.columns import ELEMENT_COLS, POSITION_COLS
from skypass.operators.deep_space import LEG_US
from skypass.operators.ephemeris import leg_bounds
from tests.builders import at, element_lines, make_record_orbits

N_SAMPLES = 41


def make_extreme_orbits(n):
    """Return n random orbits of varied size and shape, many long decayed, then a series of epochs spanning a decay."""
    rng = random.Random(7)
    random_orbits = [
        element_lines(
            epoch=at(days=-(10 ** rng.uniform(-1, 2.3))),
            inclination=rng.choice(
                [rng.uniform(15, 179), rng.uniform(0, 15), rng.uniform(0, 0.05)]
            ),
            eccentricity=rng.choice([0, 2e-4, 0.002, 0.03, 0.2, 0.45, 0.7]),
            motion=rng.choice(
                [
                    rng.uniform(0.3, 16.6),
                    rng.uniform(15, 16.6),
                    rng.uniform(15, 16.6),
                    1.0027,
                    2.0056,
                ]
            ),
            bstar=rng.choice([-1, 1, 1]) * 10 ** rng.uniform(-6, -1),
            **{angle: rng.uniform(0, 360) for angle in ("raan", "perigee", "anomaly")},
        )
        for _ in range(n)
    ]
    decaying_elements = {"motion": 16.0, "eccentricity": 0, "bstar": 3e-3}
    return random_orbits + [
        element_lines(epoch=at(hours=-k / 3), **decaying_elements)
        for k in range(600, 2700)
    ]


@pytest.fixture(scope="module")
def samples(spark):
    """Return one array per column, with a row of evenly spaced samples within one leg for each orbit and reach.

    The bounds of a row's middle sample cover the whole row.
    """
    offset_us = F.unix_micros(F.lit(at())) - F.unix_micros("epoch")
    leg_offset_us = F.least(
        F.greatest(F.pmod(offset_us, LEG_US), F.col("reach_us")),
        LEG_US - F.col("reach_us"),
    )
    orbits = make_record_orbits(spark, make_extreme_orbits(1200))
    legs = orbits.select(
        "rec_no", *ELEMENT_COLS, F.floor(offset_us / LEG_US).alias("leg_no")
    )
    legs = legs.withColumn("reach_us", F.explode(F.lit([200_000, 30_000_000])))
    legs = legs.withColumn(
        "middle_us", F.unix_micros("epoch") + F.col("leg_no") * LEG_US + leg_offset_us
    )

    def explode_timestamps(df):
        steps = df.selectExpr(
            "*", "explode(sequence(-reach_us, reach_us, reach_us div 20)) AS step_us"
        )
        return steps.selectExpr("*", "timestamp_micros(middle_us + step_us) AS ts")

    table = leg_bounds(legs.repartition(4), explode_timestamps).toArrow()
    table = table.sort_by(
        [(name, "ascending") for name in ("rec_no", "reach_us", "ts")]
    )
    return {
        name: table[name].to_numpy().reshape(-1, N_SAMPLES)
        for name in table.column_names
    }


def middle_sample(samples, name):
    return samples[name][:, [N_SAMPLES // 2]]


def test_guaranteed_success_or_failure_holds_for_every_sample(samples):
    is_valid = samples["error"] == 0
    may_work = middle_sample(samples, "may_work")
    surely_works = middle_sample(samples, "surely_works")
    assert not (is_valid & ~may_work).any() and not (~is_valid & surely_works).any()
    assert (
        set(np.unique(samples["error"])) >= {0, 1, 4, 6}
        and (may_work & ~surely_works).mean() < 0.05
    )


def test_radii_and_directions_stay_within_their_bounds(samples):
    is_valid = samples["error"] == 0
    positions = np.stack([samples[name] for name in POSITION_COLS], axis=-1)
    radii = np.linalg.norm(positions, axis=-1)
    assert (
        (middle_sample(samples, "floor_km") <= radii)
        & (radii <= middle_sample(samples, "ceiling_km"))
    )[is_valid].all()

    directions = positions / radii[..., None]
    chords = np.linalg.norm(directions - directions[:, [N_SAMPLES // 2]], axis=-1)
    assert not (chords > middle_sample(samples, "turn_rad"))[is_valid].any()
    always_valid = middle_sample(samples, "surely_works")[:, 0]
    assert (
        np.median(
            middle_sample(samples, "turn_rad")[always_valid, 0]
            / chords[always_valid].max(axis=1)
        )
        < 1.2
    )


def test_turn_bound_covers_discontinuity_between_deep_space_formulas(spark):
    def sample_directions(line_pairs, first_us, step_us, n_steps):
        def explode_timestamps(df):
            offsets = df.selectExpr(
                "*",
                f"explode(sequence(0L, {n_steps - 1})) AS step",
                f"{step_us} AS reach_us",
            )
            return offsets.selectExpr(
                "*",
                f"timestamp_micros(unix_micros(epoch) + {first_us} + step * reach_us) AS ts",
            )

        legs = make_record_orbits(spark, line_pairs).selectExpr(
            "rec_no", *ELEMENT_COLS, "0L AS leg_no"
        )
        table = (
            leg_bounds(legs, explode_timestamps)
            .toArrow()
            .sort_by([("rec_no", "ascending"), ("ts", "ascending")])
        )
        positions = np.column_stack([table[name] for name in POSITION_COLS]).reshape(
            len(line_pairs), n_steps, 3
        )
        return (
            positions / np.linalg.norm(positions, axis=-1, keepdims=True),
            table["turn_rad"].to_numpy(),
        )

    # Lunisolar perturbations push one of these inclinations across the 0.2 rad threshold within hours of the epoch.
    line_pairs = [
        element_lines(inclination=11.41 + k / 5000, raan=300, motion=1.0027)
        for k in range(500)
    ]
    third_diffs = np.linalg.norm(
        np.diff(sample_directions(line_pairs, 0, 200_000_000, 200)[0], n=3, axis=1),
        axis=-1,
    )
    orbit_index, step = np.unravel_index(third_diffs.argmax(), third_diffs.shape)
    (dense_directions,), bounds = sample_directions(
        [line_pairs[orbit_index]], 200_000_000 * step, 100_000, 6001
    )
    chords = np.linalg.norm(np.diff(dense_directions, axis=0), axis=-1)
    assert (
        chords.max() > 3 * np.median(chords)
        and (chords <= np.minimum(bounds[1:], bounds[:-1])).all()
    )
    assert np.median(bounds) < 1.1 * np.median(chords)
