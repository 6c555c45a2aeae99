"""Tests that the close-pair search gives exact results without shuffling position columns."""

import random

import pyarrow as pa

from skypass.columns import POSITION_COLS
from skypass.operators.timegrid import TimeGrid
from skypass.plans import encounters
from tests.builders import at, element_lines, reference_states, make_object_orbits
from tests.compare import assert_same_rows, run_sql
from tests.spies import record_calls


def test_finds_pairs_near_distance_threshold_without_shuffling_positions(
    spark, monkeypatch
):
    rng = random.Random(1)
    grid = TimeGrid.of(at(), 60, 0.125)
    line_pairs = [
        element_lines(raan=rng.uniform(0, 0.2), anomaly=rng.uniform(0, 0.2))
        for _ in range(40)
    ]
    cell_join_calls = record_calls(monkeypatch, encounters, "cell_mates")
    actual = encounters.find_close_pairs(
        make_object_orbits(spark, line_pairs), grid, 10
    ).toArrow()

    states = reference_states(
        line_pairs, [at(minutes=tick) for tick in range(grid.n_ticks)]
    )[["n", "ts", *POSITION_COLS]]
    expected_sql = """SELECT a.n AS object_a, b.n AS object_b, count(*) AS n_ticks, min(km) AS min_distance_km,
            min(ts) AS first_ts, max(ts) AS last_ts
        FROM samples a JOIN samples b USING (ts),
            (SELECT sqrt((a.x_km - b.x_km) ** 2 + (a.y_km - b.y_km) ** 2 + (a.z_km - b.z_km) ** 2) AS km)
        WHERE a.n < b.n AND km <= 10 GROUP BY ALL"""
    assert_same_rows(actual, run_sql(None, expected_sql, samples=pa.table(states)))
    assert 100 < len(actual) < 700
    [((shuffled_df, *_), _)] = cell_join_calls
    assert "double" not in dict(shuffled_df.dtypes).values()


def test_packs_tick_cell_and_position_into_one_column_on_multi_block_grid(
    spark, monkeypatch
):
    line_pairs = [element_lines(anomaly=degrees) for degrees in (0, 0.01, 90)]
    grid = TimeGrid.of(at(), 1, 0.2)
    cell_join_calls = record_calls(monkeypatch, encounters, "cell_mates")
    [pair] = (
        encounters.find_close_pairs(make_object_orbits(spark, line_pairs), grid, 10)
        .toArrow()
        .to_pylist()
    )

    assert (pair["object_a"], pair["object_b"], pair["n_ticks"]) == (0, 1, grid.n_ticks)
    assert (pair["first_ts"], pair["last_ts"]) == (at(), at(seconds=grid.n_ticks - 1))
    [((shuffled_df, *_), _)] = cell_join_calls
    assert shuffled_df.columns == ["block_no", "mark", "object_id"]
