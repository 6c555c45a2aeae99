"""Tests that unidentified position fixes are matched to objects using only a few samples per orbit."""

import numpy as np

from skypass.columns import POSITION_COLS
from skypass.functions.time import instant
from skypass.operators import drift
from skypass.operators.ephemeris import prepare_orbits
from skypass.plans import association
from skypass.plans.sql import load_statements
from tests.builders import (
    at,
    element_set,
    reference_states,
    make_record_orbits,
    position_fix,
    write_tables,
)
from tests.compare import assert_same_rows, run_sql
from tests.spies import record_calls
from tests.test_skipping import make_random_orbits


def test_one_sample_per_orbit_every_five_minutes_finds_all_matches(
    spark, tmp_path, monkeypatch
):
    tles = make_random_orbits(100)
    states = reference_states(
        tles,
        [at(seconds=second) for second in (*range(0, 1800, 100), 299.999999, 1799)],
    )
    offsets = np.random.default_rng(1).normal(size=(len(states), 3))
    fix_positions = (
        states[["xe", "ye", "z_km"]].to_numpy()
        + 24.9 * offsets / np.linalg.norm(offsets, axis=1)[:, None]
    )
    data_dir = write_tables(
        tmp_path,
        element_sets=[element_set(k, k, lines) for k, lines in enumerate(tles)],
        position_fixes=[
            position_fix(k, None, ts.to_pydatetime(), fix_positions[k])
            for k, ts in enumerate(states.ts)
        ],
    )
    monkeypatch.setattr(
        association, "_FIXES_PER_PORTION", len(states) // 2 + 1, raising=False
    )
    solve_calls = record_calls(monkeypatch, drift, "solve")

    actual = association.fix_association(spark, data_dir).toArrow()
    assert_same_rows(actual, run_sql(data_dir, load_statements()["fix_association"]))
    assert len(actual) > 500 and not actual["object_id"].null_count
    assert (
        0
        < sum(samples_df.count() for (samples_df, *_), _ in solve_calls)
        <= 6 * len(tles)
    )


def test_one_sample_per_orbit_every_two_hours_prunes_most_candidate_pairs(
    spark, tmp_path, monkeypatch
):
    tles = make_random_orbits(100)
    states = reference_states(
        tles,
        [
            at(seconds=second)
            for second in (*range(0, 14400, 590), 7199.999999, 7200, 14399)
        ],
    )
    offsets = np.random.default_rng(2).normal(size=(len(states), 3))
    fix_positions = (
        states[["xe", "ye", "z_km"]].to_numpy()
        + 24.9 * offsets / np.linalg.norm(offsets, axis=1)[:, None]
    )
    data_dir = write_tables(
        tmp_path,
        element_sets=[element_set(k, k, lines) for k, lines in enumerate(tles)],
        position_fixes=[
            position_fix(k, None, ts.to_pydatetime(), fix_positions[k])
            for k, ts in enumerate(states.ts)
        ],
    )
    solve_calls = record_calls(monkeypatch, drift, "solve")
    states_at_calls = record_calls(monkeypatch, association, "states_at")

    actual = association.fix_association(spark, data_dir).toArrow()
    assert_same_rows(actual, run_sql(data_dir, load_statements()["fix_association"]))
    assert len(actual) > 1000 and not actual["object_id"].null_count
    assert (
        0
        < sum(samples_df.count() for (samples_df, *_), _ in solve_calls)
        <= 2 * len(tles)
    )
    assert sum(
        candidates_df.count() for (candidates_df,), _ in states_at_calls
    ) < 3 * len(actual)


def test_all_states_are_within_circular_orbit_bounds(spark):
    tles = make_random_orbits(1000)
    midpoint_ts = at(hours=1)
    samples_df = prepare_orbits(
        make_record_orbits(spark, tles), covered_only=True
    ).withColumn("ts", instant(midpoint_ts))
    bounds = (
        drift.near_earth_circle_bounds(
            samples_df.selectExpr("*", "3600000000L AS reach_us")
        )
        .toArrow()
        .to_pandas()
    )
    states = reference_states(tles, [at(minutes=minute) for minute in range(0, 121, 3)])
    joined = states.merge(
        bounds.drop(columns="ts"), how="left", left_on="n", right_on="rec_no"
    )

    radius = np.linalg.norm(joined[list(POSITION_COLS)], axis=1)
    direction = joined[list(POSITION_COLS)].to_numpy() / radius[:, None]
    pole = joined[list(drift.POLE)].to_numpy()
    node = np.column_stack([joined[list(drift.NODE)], np.zeros(len(joined))])
    phase = (
        joined.phase_rad
        + joined.pace_rad_us * (joined.ts - midpoint_ts).dt.total_seconds() * 1e6
    ).to_numpy()[:, None]
    predicted_direction = node * np.cos(phase) + np.cross(pole, node) * np.sin(phase)
    assert (
        joined.may_work.all()
        and (joined.floor_km <= radius).all()
        and (radius <= joined.ceiling_km).all()
    )
    assert (
        np.arcsin(np.abs((direction * pole).sum(axis=1))) <= joined.off_plane_rad
    ).all()
    assert (
        np.arccos(np.clip((direction * predicted_direction).sum(axis=1), -1, 1))
        <= joined.off_course_rad
    ).all()
    assert joined.off_plane_rad.median() < 0.01
