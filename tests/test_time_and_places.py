"""Tests for time grids, Julian dates, geodesy and regions."""

import random
from datetime import UTC, date, datetime
from math import inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from skypass.columns import POSITION_COLS, SUBPOINT_COLS
from skypass.functions.earth import geodetic_to_earth_fixed, to_inertial
from skypass.functions.shapes import BoundingBox, convex_hull_contains
from skypass.functions.time import sidereal_degrees, to_micros
from skypass.functions.vectors import alias_components
from skypass.operators.geodesy import with_geodetic
from skypass.operators.regions import (
    bounding_boxes,
    filter_in_any_region,
    in_box,
    join_regions,
    create_region_table,
    with_inside_flag,
)
from skypass.operators.timegrid import (
    TimeGrid,
    day_spans,
    explode_ticks,
    grid_spans,
    time_grid,
    with_julian_date,
)
from tests.builders import at, corners


@pytest.mark.parametrize(
    ("step_seconds", "days", "n_ticks"),
    [(7, 1, 12_343), (1, 1.1, 95_040), (0.1, 5, 4_320_000), (1, 0, 0), (1, -2, 0)],
)
def test_tick_counts_are_exact(step_seconds, days, n_ticks):
    assert TimeGrid.of(at(), step_seconds, days).n_ticks == n_ticks


@pytest.mark.parametrize(
    ("step_seconds", "days"), [(0, 1), (-1, 1), (4e-7, 1), (nan, 1), (1, inf)]
)
def test_invalid_grid_raises_value_error(step_seconds, days):
    with pytest.raises(ValueError):
        TimeGrid.of(at(), step_seconds, days)


def test_default_grid_spans_five_days_from_now_in_one_second_steps():
    before_us = to_micros(datetime.now(UTC))
    grid = TimeGrid.of()
    assert before_us <= grid.start_us <= to_micros(datetime.now(UTC))
    assert (grid.step_us, grid.n_ticks) == (1_000_000, 432_000)


def test_subsecond_steps_do_not_accumulate_rounding_error(spark):
    last_row = (
        time_grid(spark, TimeGrid.of(at(), 0.1, 5))
        .orderBy(F.desc("tick"))
        .limit(1)
        .toArrow()
        .to_pylist()[0]
    )
    assert last_row["ts"] == at(days=5, milliseconds=-100)
    assert (last_row["jd"], last_row["fr"]) == (2460314.5, 863_999 / 864_000)


def test_single_row_with_long_grid_uses_all_partitions(spark):
    samples = explode_ticks(
        grid_spans(spark.range(1), TimeGrid.of(at(), 1, 5), ["id"], partitions=5)
    )
    summary = samples.withColumn("task", F.spark_partition_id()).agg(
        F.count("*"), F.count_distinct("tick"), F.max("tick"), F.count_distinct("task")
    )
    assert tuple(summary.first()) == (432_000, 432_000, 431_999, 5)


def test_day_spans_assign_each_tick_to_its_date_exactly_once(spark):
    grid = TimeGrid.of(at(hours=-1), 7, 2)
    ticks = (
        explode_ticks(day_spans(spark.range(1), grid, ["id"]))
        .orderBy("tick")
        .toArrow()
        .to_pylist()
    )
    assert [row["tick"] for row in ticks] == list(range(grid.n_ticks))
    assert all(row["ts"].date() == row["day"] for row in ticks)
    assert grid.days() == [date(2023, 12, 31), date(2024, 1, 1), date(2024, 1, 2)]


def test_julian_dates_and_sidereal_time(unfriendly_session):
    ts_parts = [(2000, 1, 1, 12), (1992, 8, 20, 12, 14), (1969, 12, 31, 18)]
    times = unfriendly_session.createDataFrame(
        [(datetime(*parts, tzinfo=UTC),) for parts in ts_parts], "ts timestamp"
    )
    j2000, aug_1992, before_1970 = (
        with_julian_date(times).withColumn("angle", sidereal_degrees("ts")).collect()
    )
    assert (j2000.jd, j2000.fr, before_1970.jd, before_1970.fr) == (
        2451544.5,
        0.5,
        2440586.5,
        0.75,
    )
    assert (j2000.angle, aug_1992.angle) == pytest.approx(
        (280.460618, 152.578788), abs=1e-6
    )


def test_known_subpoints(spark):
    cases = {
        (6378.137, 0.0, 0.0): (0, 0, 0),
        (0.0, 6878.137, 0.0): (0, 90, 500),
        (-6878.137, 0.0, 0.0): (0, 180, 500),
        (0.0, 0.0, 6856.752314245): (90, 0, 500),
        (0.0, 0.0, -6000.0): (-90, 0, -356.752314245),
        (None, 1.0, 1.0): (None, None, None),
    }
    actual = (
        with_geodetic(spark.createDataFrame(list(cases), POSITION_COLS), "ecef")
        .select(*SUBPOINT_COLS)
        .collect()
    )
    for row, expected in zip(actual, cases.values(), strict=True):
        assert tuple(row) == pytest.approx(expected, abs=1e-9)
    with pytest.raises(ValueError, match="frame"):
        with_geodetic(spark.range(1), "j2000")


def test_subpoints_round_trip_through_inertial_frame(spark):
    rng = random.Random(1)
    rows = [
        (
            rng.uniform(-90, 90),
            rng.uniform(-180, 180),
            rng.uniform(-300, 40_000),
            at(days=rng.uniform(-9e3, 9e3)),
        )
        for _ in range(2000)
    ]
    points = spark.createDataFrame(rows, ["lat", "lon", "alt", "ts"])
    inertial = points.select(
        "*",
        *alias_components(
            to_inertial(geodetic_to_earth_fixed("lat", "lon", F.col("alt")), "ts"),
            POSITION_COLS,
        ),
    )
    result = with_geodetic(inertial).toPandas()
    np.testing.assert_allclose(
        result[list(SUBPOINT_COLS)], result[["lat", "lon", "alt"]], rtol=0, atol=1e-9
    )


@pytest.mark.parametrize("session", ["spark", "unfriendly_session"])
def test_region_joins_match_brute_force(request, session):
    spark = request.getfixturevalue(session)
    rng = random.Random(2)
    origins = [(lat, lon) for lat in range(-100, 100, 15) for lon in (-200, 0, 170)]
    bounds = [
        (lat, lat + rng.randrange(40), lon, lon + rng.randrange(90))
        for lat, lon in origins
    ]
    coords = [
        (float(rng.randrange(-110, 110)), float(rng.randrange(-220, 280)))
        for _ in range(3000)
    ]
    points = spark.createDataFrame(
        [(k, *coord) for k, coord in enumerate([*coords, (nan, 0.0)])],
        ["k", *SUBPOINT_COLS[:2]],
    )
    boxes = bounding_boxes(
        create_region_table(spark, [corners(*box) for box in bounds])
    )
    expected = [
        (k, region_id)
        for k, (lat, lon) in enumerate(coords)
        for region_id, (south, north, west, east) in enumerate(bounds)
        if south <= lat <= north and west <= lon <= east
    ]
    matched_ids = sorted({k for k, _ in expected})

    assert (
        sorted((row.k, row.region_id) for row in join_regions(points, boxes).collect())
        == expected
    )
    assert (
        sorted(row.k for row in filter_in_any_region(points, boxes).collect())
        == matched_ids
    )
    flags = sorted(
        (row.k, row.inside) for row in with_inside_flag(points, boxes).collect()
    )
    assert flags == [(k, k in matched_ids) for k in range(len(coords) + 1)]
    assert sorted(
        row.k for row in in_box(points, BoundingBox(*bounds[4])).collect()
    ) == [k for k, r in expected if r == 4]
    assert filter_in_any_region(
        points, bounding_boxes(create_region_table(spark, []))
    ).isEmpty()


def test_convex_hull_includes_boundary_for_any_shape(spark):
    counts_by_shape = {
        ((0, 2), (4, 2), (2, 0), (2, 4)): 13,
        ((0, 0), (1, 1), (4, 0), (0, 4)): 15,
        ((0, 0), (4, 4), (2, 2), (2, 2)): 5,
        ((0, 0), (4, 4), (0, 4), (4, 0)): 25,
    }
    lattice = (
        create_region_table(spark, list(counts_by_shape))
        .withColumn("lat", F.expr("explode(sequence(0, 4))"))
        .withColumn("lon", F.expr("explode(sequence(0, 4))"))
    )
    actual = (
        lattice.where(
            convex_hull_contains(F.col("corners"), F.col("lat"), F.col("lon"))
        )
        .groupBy("region_id")
        .count()
    )
    assert [row["count"] for row in actual.orderBy("region_id").collect()] == list(
        counts_by_shape.values()
    )
