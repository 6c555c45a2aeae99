"""Tests for large region sets, comparing spatial index lookups and box unions with brute-force results."""

import random
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.dataset as ds
import pytest

from skypass.columns import BBOX_COLS
from skypass.operators.box_index import CELL, BoxIndex
from skypass.operators.box_union import union_of_boxes
from skypass.operators.regions import (
    filter_in_any_region,
    join_regions,
    with_inside_flag,
)
from skypass.sources.scratch import materialize
from tests.builders import at
from tests.compare import assert_same_rows, run_sql

WORLDWIDE = [(-90, 90, -180, 180), (-1e300, 0, -400, 400), (10, 80, -179, 100)]


def make_boxes_table(*groups):
    bounds = np.concatenate(groups, dtype=float)
    return pa.table(
        {
            "region_id": np.arange(len(bounds)),
            **dict(zip(BBOX_COLS, bounds.T, strict=True)),
        }
    )


def random_boxes(rng, n, height, width):
    south = rng.uniform(-91, 91, n)
    west = rng.uniform(-181, 181, n)
    return np.column_stack(
        [south, south + height * rng.uniform(0.9, 1, n), west, west + width]
    )


def random_points(rng, n, *extra_points):
    coords = np.concatenate(
        [rng.uniform([-90, -180], [90, 180], (n, 2)), *extra_points]
    )
    return pa.table(
        {
            "point_id": np.arange(len(coords)),
            "lat_deg": coords[:, 0],
            "lon_deg": coords[:, 1],
        }
    )


def reference_point_box_pairs(points, boxes):
    return run_sql(
        None,
        "SELECT point_id, region_id FROM points JOIN boxes ON $in_box",
        points=points,
        boxes=boxes,
    )


def test_index_yields_few_candidates_for_a_million_small_and_a_few_worldwide_boxes(
    spark,
):
    rng = np.random.default_rng(1)
    small_boxes = random_boxes(rng, 1_000_000, 0.05, 0.05)
    boxes = make_boxes_table(small_boxes, WORLDWIDE)
    points = random_points(rng, 400, small_boxes[:50, ::2], small_boxes[:50, 1::2])
    points_df = spark.createDataFrame(points)
    boxes_df = materialize(spark.createDataFrame(boxes), "boxes")
    assert_same_rows(
        join_regions(points_df, boxes_df).select("point_id", "region_id").toArrow(),
        reference_point_box_pairs(points, boxes),
    )
    index = BoxIndex.of(boxes_df)
    assert len(index.sizes) == 2 and sum(index.sizes.values()) < 6 * len(boxes)
    assert index.probes(points_df).join(index.entries, CELL).count() < 6 * len(points)


@pytest.mark.parametrize("session", ["spark", "unfriendly_session"])
def test_region_lookups_match_brute_force_across_grid_shapes(request, session):
    spark = request.getfixturevalue(session)
    rng = np.random.default_rng(2)
    box_groups = [
        random_boxes(rng, 300, *dimensions)
        for dimensions in ((0, 0), (0.01, 200), (3, 3))
    ]
    boxes = make_boxes_table(*box_groups, random_boxes(rng, 20, 40, 0.5), WORLDWIDE[2:])
    corners = np.concatenate(
        [group[:40, side::2] for group in box_groups for side in (0, 1)]
    )
    points = random_points(
        rng,
        3000,
        corners,
        np.nextafter(corners, 999),
        [(np.nan, 0), (95, 0), (90, 180)],
    )
    points_df = spark.createDataFrame(points)
    boxes_df = spark.createDataFrame(boxes)
    expected_pairs = reference_point_box_pairs(points, boxes)
    assert len(BoxIndex.of(boxes_df).sizes) == 4

    inside_ids = sorted(set(expected_pairs["point_id"].to_pylist()))
    assert (
        sorted(
            row.point_id for row in filter_in_any_region(points_df, boxes_df).collect()
        )
        == inside_ids
    )
    flags = (
        with_inside_flag(points_df, boxes_df).orderBy("point_id").toArrow()["inside"]
    )
    assert len(flags) == len(points) and np.flatnonzero(flags).tolist() == inside_ids
    left_joined = (
        join_regions(points_df, boxes_df, keep_outside=True)
        .select("point_id", "region_id")
        .toArrow()
    )
    assert_same_rows(
        left_joined, points.select(["point_id"]).join(expected_pairs, "point_id")
    )


def count_scanned_rows(df):
    """Execute the query and return the numOutputRows metric of its Parquet scan."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    (scan,) = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in leaf.nodeName()
    )
    return scan.metrics().apply("numOutputRows").value()


def merge_intervals(intervals):
    result = []
    for low, high in sorted(intervals):
        if result and low <= result[-1][1]:
            result[-1] = result[-1][0], max(result[-1][1], high)
        else:
            result.append((low, high))
    return result


def reference_union(boxes):
    nondegenerate = [box for box in boxes if box[0] < box[1] and box[2] < box[3]]
    slab_intervals = []
    for south, north in pairwise(
        sorted({lat for box in nondegenerate for lat in box[:2]})
    ):
        slab_intervals += [
            (lons, (south, north))
            for lons in merge_intervals(
                b[2:] for b in nondegenerate if b[0] <= south and north <= b[1]
            )
        ]
    by_interval = groupby(sorted(slab_intervals), lambda entry: entry[0])
    union_boxes = {
        (*lats, *lons)
        for lons, entries in by_interval
        for lats in merge_intervals(slab for _, slab in entries)
    }
    for box in set(boxes) - set(nondegenerate):
        span_axis, fixed_axis = (2, 0) if box[0] == box[1] else (0, 2)
        coverage = merge_intervals(
            b[span_axis : span_axis + 2]
            for b in nondegenerate
            if b[fixed_axis] <= box[fixed_axis] <= b[fixed_axis + 1]
        )
        if not any(
            low <= box[span_axis] and box[span_axis + 1] <= high
            for low, high in coverage
        ):
            union_boxes.add(box)
    return union_boxes


def test_unions_of_small_and_tiled_sets_match_reference_sweep_line(spark, monkeypatch):
    monkeypatch.setattr("skypass.operators.box_union._BOXES_PER_TILE", 8)
    rng = random.Random(5)

    def random_grid_box(step, max_steps):
        south, west = (step * rng.randrange(-max_steps, max_steps) for _ in range(2))
        return (
            south,
            south + step * rng.randrange(4),
            west,
            west + step * rng.randrange(4),
        )

    boxes_by_owner = {
        k: [random_grid_box(32.0, 2) for _ in range(rng.randrange(1, 14))]
        for k in range(100)
    }
    boxes_by_owner[100] = [random_grid_box(4.0, 20) for _ in range(700)] + [
        (-1e300, -70.0, 0.1, 1e300),
        (3.0, 3.5, -400.0, 400.0),
    ]
    boxes_by_owner[101] = [random_grid_box(0.1, 9) for _ in range(200)]
    boxes_by_owner[None] = [
        (-100.0, 0.0, -200.0, 200.0),
        (0.0, 90.0, -180.0, 180.0),
        (0.0, 90.0, -180.0, 180.0),
    ]
    table = pd.DataFrame(
        [box for boxes in boxes_by_owner.values() for box in boxes], columns=BBOX_COLS
    )
    table = pa.table(table).append_column(
        "owner", pa.array([key for key, boxes in boxes_by_owner.items() for _ in boxes])
    )
    actual = union_of_boxes(spark.createDataFrame(table), ["owner"]).collect()
    expected = {
        (key, *box)
        for key, boxes in boxes_by_owner.items()
        for box in reference_union(boxes)
    }
    assert len(actual) == len(expected) and {row[:5] for row in actual} == expected
    assert sum(row.area_km2 for row in actual if row.owner is None) == pytest.approx(
        4 * np.pi * 6378.137**2, abs=1e-4
    )
