"""Boundary condition tests for the jobs, with hand-computed expected results."""

import math
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from skypass.columns import POSITION_COLS
from skypass.operators.ephemeris import ephemeris, ground_track
from skypass.operators.regions import bounding_boxes, create_region_table
from skypass.operators.timegrid import TimeGrid
from skypass.plans import stations
from skypass.plans.accuracy import region_agreement
from skypass.plans.encounters import find_close_pairs
from skypass.plans.ephemerides import find_first_failures
from skypass.plans.feed import compare_catalogs
from skypass.plans.history import fit_axis_trends, reconstruct_overflights
from skypass.plans.observations import resample_fixes
from skypass.plans.requests import expand_grids, compute_request_sizes
from skypass.plans.selection import select_greedily
from skypass.plans.traffic import (
    compute_coverage,
    compute_hourly_traffic,
    compute_operator_totals,
    find_passes,
)
from tests.builders import (
    at,
    catalog_text,
    corners,
    element_lines,
    element_set,
    make_object_orbits,
    make_record_orbits,
    position_fix,
    make_table_df,
)

THREE_HOURS = TimeGrid.of(at(), 60, 0.125)
GLOBE = corners(-90, 90, -180, 180)


def collect_sorted_rows(df):
    return sorted((tuple(row.values()) for row in df.toArrow().to_pylist()), key=str)


def make_hits_df(spark, ticks_by_key):
    """Build a hits DataFrame from a mapping of (region_id, rec_no) to ticks. Altitude is 500 km plus the tick index."""
    rows = [
        (region_id, "f", rec_no, rec_no, tick)
        for (region_id, rec_no), ticks in ticks_by_key.items()
        for tick in ticks
    ]
    hits_df = spark.createDataFrame(
        rows, "region_id long, source string, rec_no long, sat_id int, tick long"
    )
    return hits_df.withColumns(
        {"ts": THREE_HOURS.ts(F.col("tick")), "alt_km": F.col("tick") + 500.0}
    )


def make_regions_df(spark, n_regions):
    return spark.range(n_regions).toDF("region_id")


def test_single_tick_gap_splits_passes_and_only_grid_edges_are_clipped(spark):
    passes_df = find_passes(
        make_hits_df(spark, {(0, 1): [0, 1, 3, 179], (1, 1): [1, 178]}), THREE_HOURS
    )
    assert set(
        collect_sorted_rows(
            passes_df.select(
                "region_id", "entry_ts", "exit_ts", "n_ticks", "min_alt_km", "clipped"
            )
        )
    ) == {
        (0, at(), at(minutes=1), 2, 500, True),
        (0, at(minutes=3), at(minutes=3), 1, 503, False),
        (0, at(minutes=179), at(minutes=179), 1, 679, True),
        (1, at(minutes=1), at(minutes=1), 1, 501, False),
        (1, at(minutes=178), at(minutes=178), 1, 678, False),
    }


def test_coverage_counts_gaps_at_grid_edges_and_reports_earliest_peak(spark):
    ticks = {
        (0, 1): range(180),
        (1, 1): range(1, 179),
        (2, 1): [100, 101, 150],
        (2, 2): [101, 150],
        (3, 1): [0],
    }
    assert collect_sorted_rows(
        compute_coverage(
            make_hits_df(spark, ticks), make_regions_df(spark, 5), THREE_HOURS
        )
    ) == [
        (0, 180, 0, 0, 1, at()),
        (1, 178, 2, 60, 1, at(minutes=1)),
        (2, 3, 3, 6000, 2, at(minutes=101)),
        (3, 1, 1, 179 * 60, 1, at()),
        (4, 0, 1, 180 * 60, 0, None),
    ]


def test_hourly_bucket_start_is_inclusive(spark):
    hits_df = make_hits_df(spark, {(0, 1): [58, 59, 60], (0, 2): [60, 119]})
    assert collect_sorted_rows(
        compute_hourly_traffic(hits_df, make_regions_df(spark, 1), THREE_HOURS)
    ) == [
        (0, at(), 2, 1, 1),
        (0, at(hours=1), 3, 2, 2),
        (0, at(hours=2), 0, 0, 2),
    ]


def test_operator_totals_deduplicate_hits_across_regions(spark):
    ticks = {(0, 1): [5, 6], (1, 1): [6], (1, 2): [6], (1, 3): [7]}
    hits_df = make_hits_df(spark, ticks).withColumnRenamed("rec_no", "object_id")
    objects_df = make_table_df(
        spark, "space_objects", [(1, None, " Acme", None), (2, None, "ACME ", None)]
    )
    assert set(collect_sorted_rows(compute_operator_totals(hits_df, objects_df))) == {
        *(("acme", 0, 2, 1), ("acme", 1, 2, 2), ("acme", None, 3, 2)),
        *(("unknown", 1, 1, 1), ("unknown", None, 1, 1)),
        *((None, 0, 2, 1), (None, 1, 3, 3), (None, None, 4, 3)),
    }


def test_greedy_selection_breaks_ties_by_record_and_stops_at_zero_gain(spark):
    hits_df = make_hits_df(
        spark,
        {
            (0, 1): [0, 1, 59],
            (0, 2): [59, 60],
            (0, 3): [59, 60],
            (0, 4): [119, 120],
            (1, 5): [0],
        },
    )
    picks_df = select_greedily(hits_df, max_picks=10).select(
        "pick_no", "rec_no", "n_new", "n_covered"
    )
    assert collect_sorted_rows(picks_df) == [(1, 2, 2, 2), (2, 4, 1, 3), (3, 5, 1, 4)]


def test_contact_window_minimum_elevation_is_inclusive(spark):
    orbits = make_record_orbits(
        spark, [element_lines(inclination=90, perigee=0, anomaly=70)]
    )
    grid = TimeGrid.of(at(), 60, 0.008)

    def make_polar_stations_df(*min_elevations):
        return make_table_df(
            spark,
            "ground_stations",
            [(k, None, 90, 0, 0, min_deg) for k, min_deg in enumerate(min_elevations)],
        )

    # The satellite starts 20 degrees before the pole at 3.75 degrees/minute, so it is highest at ticks 5, 6 and 4.
    tick4_elevation = (
        stations.find_visible_samples(
            ephemeris(orbits, grid), make_polar_stations_df(0)
        )
        .where("tick = 4")
        .first()
        .elevation_deg
    )
    contacts_df = stations.find_contact_windows(
        orbits,
        grid,
        make_polar_stations_df(tick4_elevation, math.nextafter(tick4_elevation, 90)),
    )
    assert collect_sorted_rows(
        contacts_df.select("station_id", "rise_ts", "set_ts", "n_ticks")
    ) == [
        (0, at(minutes=4), at(minutes=6), 3),
        (1, at(minutes=5), at(minutes=6), 2),
    ]


def test_fixes_exactly_ninety_seconds_apart_are_interpolated(spark):
    fixes = [
        (1, 15, 7000),
        (1, 105, 7090),
        (2, 15, 7000),
        (2, 105.000001, 7090),
        (3, 60, 7001),
        (3, 60, 7002),
    ]
    rows = [
        position_fix(k, object_id, at(seconds=s), (x, 0, 0), frame="teme")
        for k, (object_id, s, x) in enumerate(fixes)
    ]
    resampled_df = resample_fixes(
        make_table_df(spark, "position_fixes", rows), 60_000_000, 90_000_000
    )
    assert collect_sorted_rows(resampled_df) == [
        (1, at(minutes=1), 7045, 0, 0, True),
        (3, at(minutes=1), 7002, 0, 0, False),
    ]


def test_catalog_includes_version_exactly_seven_days_old(spark):
    epoch_resolution = timedelta(microseconds=864)
    rows = [
        element_set(1, 1, element_lines(epoch=at(days=-7))),
        element_set(2, 2, element_lines(epoch=at(days=-7) - epoch_resolution)),
        element_set(3, 3, element_lines(epoch=at(days=-6))),
        element_set(4, 4, element_lines(epoch=at(days=-6) - epoch_resolution)),
        element_set(5, 5, element_lines(), received_at=at()),
        element_set(6, 6, element_lines(), received_at=at(days=1)),
        *(
            element_set(7, 7, element_lines()),
            element_set(17, 7, element_lines(), received_at=at(hours=1)),
        ),
        *(
            element_set(8, 8, element_lines()),
            element_set(
                18, 8, element_lines(epoch=at() + epoch_resolution), at(hours=1)
            ),
        ),
    ]
    changes_df = compare_catalogs(
        make_table_df(spark, "element_sets", rows), at(), at(days=1), timedelta(days=7)
    )
    assert collect_sorted_rows(
        changes_df.select("object_id", "change", "old_set_id", "new_set_id")
    ) == [
        (1, "dropped", 1, None),
        (4, "dropped", 4, None),
        (5, "added", None, 5),
        (7, "reissued", 7, 17),
        (8, "updated", 8, 18),
    ]


def test_reports_first_failure_even_if_propagation_recovers(spark):
    # With a two-hour period, these orbits reach perigee, far below the Earth's surface, on every other tick.
    subsurface_orbit = {"motion": 12.0, "eccentricity": 0.3}
    tles = [
        *(element_lines(anomaly=angle, **subsurface_orbit) for angle in (180, 0)),
        element_lines(),
        element_lines(motion=1),
    ]
    ((rec_no, fail_ts, error, last_alt_km),) = collect_sorted_rows(
        find_first_failures(
            make_record_orbits(spark, tles), TimeGrid.of(at(), 3600, 0.25)
        ).drop("source", "sat_id")
    )
    assert (rec_no, fail_ts, error) == (0, at(hours=1), 6)
    assert last_alt_km == pytest.approx(8059 * 1.3 - 6375, abs=15)


def test_trend_requires_at_least_three_versions_excluding_superseded_ones(spark):
    def make_version(set_id, object_id, day, axis_km):
        motion = math.sqrt(398600.8 / axis_km**3) * 86400 / (2 * math.pi)
        return element_set(
            set_id, object_id, element_lines(epoch=at(days=day), motion=motion)
        )

    history = [
        (1, -1, 9000),
        (1, -1, 7000),
        (1, 0, 7003),
        (1, 1, 7002),
        (2, 0, 7000),
        (2, 1, 7001),
        (2, 1, 7002),
    ]
    history += [(3, day, 7000) for day in range(3)]
    element_sets_df = make_table_df(
        spark,
        "element_sets",
        [make_version(k, *entry) for k, entry in enumerate(history)] * 2,
    )
    assert collect_sorted_rows(
        fit_axis_trends(element_sets_df, at(), min_versions=3)
    ) == [
        pytest.approx((1, 3, 1, 7000 + 5 / 3, 3 / 7), abs=1e-4),
        pytest.approx((3, 3, 0, 7000, None), abs=1e-4),
    ]


def test_version_takes_effect_exactly_at_its_epoch(spark):
    rows = [
        element_set(1, 1, element_lines(epoch=at(hours=12)), received_at=at(days=9)),
        element_set(
            2, 1, element_lines(epoch=at(hours=30, microseconds=864), motion=18.5)
        ),
    ]
    element_sets_df = make_table_df(spark, "element_sets", rows)
    boxes = bounding_boxes(create_region_table(spark, [GLOBE, GLOBE]))
    assert collect_sorted_rows(
        reconstruct_overflights(element_sets_df, TimeGrid.of(at(), 3600, 2), boxes)
    ) == [
        (1, date(2024, 1, 1), 12, 1, 0, 12),
        (1, date(2024, 1, 2), 24, 2, 17, 7),
    ]


def test_fix_on_region_boundary_counts_as_inside(spark):
    # At the epoch, the predicted position is 47 degrees north, while the observed fix is on the equator.
    element_sets_df = make_table_df(
        spark, "element_sets", [element_set(1, 7, element_lines())]
    )
    fixes = [position_fix(k, 7, at(microseconds=-k), (7000, 0, 0)) for k in (0, 0, 1)]
    regions = [
        corners(0, 60, -180, 180),
        corners(-10, 0, 0, 10),
        corners(1e-9, 60, -180, 180),
        corners(-9, -1, 0, 9),
    ]
    boxes = bounding_boxes(create_region_table(spark, regions))
    agreement_df = region_agreement(
        make_table_df(spark, "position_fixes", fixes), element_sets_df, boxes
    )
    assert collect_sorted_rows(agreement_df) == [
        (0, 1, 0, 0, 1),
        (1, 0, 1, 0, 0),
        (2, 0, 0, 1, 0),
        (3, 0, 0, 0, None),
    ]


def test_close_pair_distance_threshold_is_inclusive(spark):
    orbits = make_object_orbits(spark, [element_lines(), element_lines(anomaly=40.05)])
    grid = TimeGrid.of(at(), 60, 1e-4)
    a, b = ground_track(orbits, grid, ["object_id"]).select(*POSITION_COLS).collect()
    dx, dy, dz = (p - q for p, q in zip(a, b, strict=True))
    distance_km = math.sqrt(dx * dx + dy * dy + dz * dz)
    assert distance_km == pytest.approx(6945 * math.radians(0.05), rel=0.01)
    assert collect_sorted_rows(find_close_pairs(orbits, grid, distance_km)) == [
        (0, 1, 1, distance_km, at(), at())
    ]
    assert find_close_pairs(orbits, grid, math.nextafter(distance_km, 0)).isEmpty()


def make_requests_df(spark, grids):
    return make_table_df(
        spark,
        "run_requests",
        [(k, "f", at(), *grid, [GLOBE], None, 1) for k, grid in enumerate(grids)],
    )


def test_tick_count_is_exact_for_very_long_spans(spark):
    grids = [(60, 1e8), (120, 1.1), (7, 1e12), (1e300, 1), (86400e40, 2.5e40)]
    grids += [(1e-6, 1e8), (1e-6, 1e300), (1e305, 1e301)]
    files_df = make_table_df(
        spark, "catalog_files", [("f", at(), catalog_text([element_lines()] * 2))]
    )
    assert collect_sorted_rows(
        compute_request_sizes(make_requests_df(spark, grids), files_df).select(
            "request_id", "status", "n_ticks"
        )
    ) == [
        (0, "ok", 144_000_000_000),
        (1, "ok", 792),
        (2, "ok", 86400 * 10**12 // 7 + 1),
        (3, "ok", 1),
        (4, "ok", 3),
        (5, "too_large", None),
        (6, "too_large", None),
        (7, "ok", 9),
    ]


def test_very_large_steps_give_exact_timestamps_and_null_past_year_9999(spark):
    offset_s = F.unix_seconds("ts") - int(at().timestamp())
    ticks_df = expand_grids(
        make_requests_df(spark, [(1e11, 4e6), (4e12, 1.5e8)])
    ).select("request_id", "tick", offset_s)
    first_request_ticks = [(0, 0, 0), (0, 1, 10**11), (0, 2, 2 * 10**11), (0, 3, None)]
    assert collect_sorted_rows(ticks_df) == [
        *first_request_ticks,
        (1, 0, 0),
        (1, 1, None),
        (1, 2, None),
        (1, 3, None),
    ]


def test_request_is_too_large_only_on_int64_overflow(spark):
    files_df = make_table_df(
        spark, "catalog_files", [("f", at(), catalog_text([element_lines()]))]
    )
    sizes_df = compute_request_sizes(
        make_requests_df(spark, [(1e-6, 106_751_991), (1e-6, 106_751_992)]), files_df
    )
    assert collect_sorted_rows(sizes_df.select("request_id", "status")) == [
        (0, "ok"),
        (1, "too_large"),
    ]
