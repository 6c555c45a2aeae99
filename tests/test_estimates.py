"""Tests that approximate jobs stay within their stated tolerance of brute-force results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from skypass.columns import POSITION_COLS
from skypass.operators.overflights import count_outcomes
from skypass.operators.regions import bounding_boxes, create_region_table
from skypass.operators.timegrid import TimeGrid
from skypass.plans import standard
from skypass.plans.ephemerides import ephemeris_thinning
from skypass.plans.full_rate import (
    approx_full_rate_counts,
    estimate_hit_counts,
    pass_edge_times,
)
from skypass.plans.observations import (
    approx_distinct_visitors,
    build_daily_visitor_sketches,
    estimate_distinct_visitors,
)
from skypass.plans.traffic import approx_altitude_quantiles
from tests.builders import at, catalog_text, corners, element_lines, write_tables
from tests.compare import assert_same_rows, run_sql
from tests.odd_tables import UNUSUAL_ORBITS

# Weeks after this orbit decays, the model returns rapidly changing positions far from Earth without reporting an error.
DECAYED_ORBIT = element_lines(90, at(days=-40), motion=16.0, eccentricity=0, bstar=3e-3)


@pytest.fixture(scope="module")
def hard_dir(spark, tmp_path_factory):
    line_pairs = [
        *UNUSUAL_ORBITS.values(),
        element_lines(motion=14.4),
        element_lines(motion=14.4),
        DECAYED_ORBIT,
    ]
    return write_tables(
        tmp_path_factory.mktemp("hard"),
        catalog_files=[("hard.txt", at(), catalog_text(line_pairs))],
    )


def test_every_crossing_is_found_within_a_tenth_of_a_second(spark, data_dir):
    edges = pass_edge_times(spark, data_dir).toArrow()
    crossings_sql = """WITH grid(step_s, n_ticks) AS (VALUES (60, 1440)), $catalog_on_grid,
        sides AS (SELECT *, $in_wide_box AS inside FROM located)
        SELECT a.source, a.rec_no, a.sat_id, a.ts AS tick_ts, if(b.inside, 'enter', 'exit') AS event
        FROM sides a JOIN sides b ON a.source = b.source AND a.rec_no = b.rec_no AND b.tick = a.tick + 1
        WHERE a.inside != b.inside"""
    assert_same_rows(edges.drop_columns("edge_ts"), run_sql(data_dir, crossings_sql))

    violations_sql = """WITH $catalog,
        samples AS (
            SELECT event, side, $elements, epoch_us(edge_ts) + side * 100000 AS us,
                epoch_us(edge_ts) - epoch_us(tick_ts) AS delay_us
            FROM edges JOIN orbits USING (source, rec_no), (VALUES (-1), (1)) t(side)
        ), $states, $located
        SELECT * FROM located
        WHERE $in_wide_box != ((event = 'enter') = (side = 1)) OR delay_us NOT BETWEEN 0 AND 6e7"""
    assert run_sql(data_dir, violations_sql, edges=edges).num_rows == 0


def test_estimated_counts_are_within_one_percent_even_for_decayed_orbit(
    spark, hard_dir
):
    grid = TimeGrid.of(at(), 1, 5)
    estimates = estimate_hit_counts(
        standard.load_catalog_orbits(spark, hard_dir), grid, standard.WIDE_BOX, 0.01
    )
    exact_sql = """WITH grid(step_s, n_ticks) AS (VALUES (1, 432000)), $catalog_on_grid
        SELECT rec_no, count(*) FILTER ($in_wide_box) AS n FROM orbits LEFT JOIN located USING (rec_no) GROUP BY 1"""
    merged = (
        estimates.toPandas()
        .merge(run_sql(hard_dir, exact_sql).to_pandas(), how="outer")
        .sort_values("rec_no")
    )
    assert merged.n.iloc[-1] > 0
    assert (merged.approx_hits - merged.n).abs().max(
        skipna=False
    ) <= 0.01 * grid.n_ticks
    assert (merged.approx_hits[merged.n == 0] == 0).all()
    assert merged.approx_hits.iloc[-2] == merged.approx_hits.iloc[-3]


def test_estimates_at_a_tenth_of_a_second_are_close_to_the_exact_counts(spark, odd_dir):
    boxes = bounding_boxes(create_region_table(spark, [standard.WIDE_REGION]))
    exact = count_outcomes(
        standard.load_catalog_orbits(spark, odd_dir), TimeGrid.of(at(), 0.1, 5), boxes
    ).toPandas()
    merged = (
        approx_full_rate_counts(spark, odd_dir).toPandas().merge(exact, how="outer")
    )
    assert (merged.approx_hits - merged.n_hits).abs().max(skipna=False) <= 43_200
    assert merged.approx_hits.sum() == pytest.approx(merged.n_hits.sum(), rel=0.002)


@pytest.mark.parametrize("tables", ["sample_dir", "hard_dir"])
def test_thinned_ephemeris_interpolates_every_sample_within_tolerance(
    spark, request, tables
):
    input_dir = request.getfixturevalue(tables)
    samples_sql = """WITH grid(step_s, n_ticks) AS (VALUES (10, 1080)), $catalog_on_grid
        SELECT s.*, k.x_km AS kept_x_km, k.y_km AS kept_y_km, k.z_km AS kept_z_km,
            tick - row_number() OVER (PARTITION BY source, rec_no ORDER BY tick) AS run
        FROM located s LEFT JOIN (SELECT * EXCLUDE (ts), epoch_us(ts) AS us FROM kept) k USING (source, rec_no, us)
        ORDER BY tick"""
    thinned = ephemeris_thinning(spark, input_dir).toArrow()
    samples = run_sql(input_dir, samples_sql, kept=thinned).to_pandas()
    assert samples.kept_x_km.count() == thinned.num_rows <= 0.3 * len(samples)
    for _, run in samples.groupby(["source", "rec_no", "run"]):
        retained = run.dropna(subset="kept_x_km")
        assert (retained.tick.min(), retained.tick.max()) == (
            run.tick.min(),
            run.tick.max(),
        )
        errors = [
            np.interp(run.tick, retained.tick, retained[f"kept_{name}"]) - run[name]
            for name in POSITION_COLS
        ]
        assert np.linalg.norm(errors, axis=0).max() <= 5


def test_altitude_quantiles_are_within_one_percent_in_rank(spark, data_dir):
    exact = run_sql(
        data_dir,
        "WITH $day_hits SELECT region_id, list(alt_km ORDER BY alt_km) FROM hits GROUP BY 1",
    )
    altitudes = dict(zip(*exact.to_pydict().values(), strict=True))
    estimates = approx_altitude_quantiles(spark, data_dir).collect()
    assert {row.region_id: row.n_hits for row in estimates} == {
        key: len(values) for key, values in altitudes.items()
    }
    for row in estimates:
        for quantile, estimate in zip((0.05, 0.5, 0.95), row[2:], strict=True):
            ranks = np.floor((quantile - 0.01) * row.n_hits), np.ceil(
                (quantile + 0.01) * row.n_hits
            )
            low, high = (
                altitudes[row.region_id][int(rank) - 1]
                for rank in np.clip(ranks, 1, row.n_hits)
            )
            assert low - 1e-3 <= estimate <= high + 1e-3


def test_visitor_sketches_are_exact_at_low_cardinality(spark, data_dir):
    exact_sql = """WITH $fixes, $boxes
        SELECT region_id, make_timestamp(us)::DATE AS day, count(*) AS n_fixes,
            count(DISTINCT object_id) AS approx_objects
        FROM fixes JOIN boxes ON $in_box GROUP BY GROUPING SETS ((region_id, day), (region_id))"""
    assert_same_rows(
        approx_distinct_visitors(spark, data_dir).toArrow(),
        run_sql(data_dir, exact_sql),
    )


def test_visitor_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    fixes = spark.range(400_000).selectExpr(
        "id AS fix_id",
        "id % 300000 AS object_id",
        "timestamp_seconds(id div 200000 * 86400) AS ts",
        "'ecef' AS frame",
        *(f"5000d AS {name}" for name in POSITION_COLS),
    )
    sketches = build_daily_visitor_sketches(
        fixes, bounding_boxes(create_region_table(spark, [corners(0, 90, 0, 90)]))
    )
    assert sketches.agg(F.max(F.length("sketch"))).first()[0] < 70_000
    estimates = [
        row.approx_objects
        for row in estimate_distinct_visitors(sketches).orderBy("day").collect()
    ]
    assert estimates == pytest.approx([300_000, 200_000, 200_000], rel=0.05)
