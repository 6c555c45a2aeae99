"""Tests for the orbit models against published values and their own invariants."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from skypass.columns import POSITION_COLS, STATE_COLS, VELOCITY_COLS
from skypass.operators.deep_space import timestamp_to_leg
from skypass.operators.ephemeris import (
    deep_space_ephemeris,
    ephemeris,
    ephemeris_at,
    propagate_legs,
    propagate_spans,
    states_at,
)
from skypass.operators.geodesy import with_geodetic
from skypass.operators.records import records_from_pairs
from skypass.operators.timegrid import TimeGrid, with_span
from skypass.plans.ephemerides import ephemeris_deep_space, epoch_states
from tests.builders import at, element_lines, reference_states, make_record_orbits
from tests.compare import assert_same_rows, run_sql
from tests.odd_tables import UNUSUAL_ORBITS

# Verification cases of Vallado, Crawford, Hujsak and Kelso, AIAA 2006-6753: TLE lines, then states by minutes from epoch.
# They were written down from memory and have not been compared with the paper itself.
PUBLISHED_CASES = {
    "near Earth, eccentric": (
        "1 00005U 58002B   00179.78495062  .00000023  00000-0  28098-4 0  4753",
        "2 00005  34.2682 348.7242 1859667 331.7664  19.3264 10.82419157413667",
        {
            0: (
                7022.46529266,
                -1400.08296755,
                0.03995155,
                1.893841015,
                6.405893759,
                4.534807250,
            ),
            360: (
                -7154.03120202,
                -3783.17682504,
                -3536.19412294,
                4.741887409,
                -4.151817765,
                -2.093935425,
            ),
            4320: (
                -9060.47373569,
                4658.70952502,
                813.68673153,
                -2.232832783,
                -4.110453490,
                -3.157345433,
            ),
        },
    ),
    "near Earth, full drag": (
        "1 06251U 62025E   06176.82412014  .00008885  00000-0  12808-3 0  3985",
        "2 06251  58.0579  54.0425 0030035 139.1568 221.1854 15.56387291  6774",
        {
            120: (
                -3935.69800083,
                409.10980837,
                5471.33577327,
                -3.374784183,
                -6.635211043,
                -1.942056221,
            )
        },
    ),
    "near Earth, low perigee": (
        "1 88888U          80275.98708465  .00073094  13844-3  66816-4 0    87",
        "2 88888  72.8435 115.9689 0086731  52.6988 110.5714 16.05824518  1058",
        {
            120: (
                1020.69234558,
                2286.56260634,
                -6191.55565927,
                -3.746543902,
                6.467532721,
                1.827985678,
            )
        },
    ),
    "deep space, no resonance": (
        "1 11801U          80230.29629788  .01431103  00000-0  14311-1 0    13",
        "2 11801  46.7916 230.4354 7318036  47.4722  10.4117  2.28537848    13",
        {
            360: (
                -3305.22148694,
                32410.84323331,
                -24697.16974954,
                -1.301137319,
                -1.151315600,
                -0.283335823,
            ),
            720: (
                14271.29083858,
                24110.44309009,
                -4725.76320143,
                -0.320504528,
                2.679841539,
                -2.084054355,
            ),
            1440: (
                9787.87836256,
                33753.32249667,
                -15030.79874625,
                -1.094251553,
                0.923589906,
                -1.522311008,
            ),
        },
    ),
    "deep space, half-day resonance": (
        "1 08195U 75081A   06176.33215444  .00000099  00000-0  11873-3 0   813",
        "2 08195  64.1586 279.0717 6877146 264.7651  20.2257  2.00491383225656",
        {
            0: (
                2349.89483350,
                -14785.93811562,
                0.02119378,
                2.721488096,
                -3.256811655,
                4.498416672,
            ),
            120: (
                15223.91713658,
                -17852.95881713,
                25280.39558224,
                1.079041732,
                0.875187372,
                2.485682813,
            ),
        },
    ),
    "deep space, geostationary": (
        "1 28626U 05008A   06176.46683397 -.00000205  00000-0  10000-3 0  2190",
        "2 28626   0.0019 286.9433 0000335  13.7918  55.6504  1.00270176  4891",
        {
            0: (
                42080.71852213,
                -2646.86387436,
                0.81851294,
                0.193105177,
                3.068688251,
                0.000438449,
            ),
            120: (
                37740.00085593,
                18802.76872802,
                3.45512584,
                -1.371035206,
                2.752105932,
                0.000336883,
            ),
        },
    ),
}

RESONANT_ORBITS = [UNUSUAL_ORBITS["geostationary"], UNUSUAL_ORBITS["half-day"]]


def mixed_states_at(samples):
    return propagate_spans(
        with_span(samples, F.unix_micros("ts"), 1, 0, 1).drop("ts"), deep_space=True
    )


@pytest.fixture(scope="module")
def verification_states(spark):
    orbits = make_record_orbits(spark, [case[:2] for case in PUBLISHED_CASES.values()])
    samples = orbits.withColumn(
        "minute", F.explode(F.lit([0, 120, 360, 720, 1440, 4320]))
    )
    states = mixed_states_at(
        samples.withColumn("ts", F.expr("timestampadd(MINUTE, minute, epoch)"))
    )
    return {
        (list(PUBLISHED_CASES)[row.rec_no], row.tsince_min): row
        for row in states.collect()
    }


@pytest.mark.parametrize("case", PUBLISHED_CASES)
def test_states_match_published_values(verification_states, case):
    for minute, expected in PUBLISHED_CASES[case][2].items():
        row = verification_states[case, minute]
        assert [row[name] for name in POSITION_COLS] == pytest.approx(
            expected[:3], abs=1e-6
        )
        assert [row[name] for name in VELOCITY_COLS] == pytest.approx(
            expected[3:], abs=1e-8
        )


def test_failed_samples_have_error_code_and_null_state(spark):
    error_codes = {
        "polar": 0,
        "underground": 6,
        "no mean motion": 2,
        "parabolic": 4,
        "geostationary": 100,
    }
    records = records_from_pairs(spark, [UNUSUAL_ORBITS[name] for name in error_codes])
    states = epoch_states(records).orderBy("rec_no").collect()
    assert [row.error for row in states] == list(error_codes.values())
    assert all(
        (row[name] is None) == (row.error != 0) for row in states for name in STATE_COLS
    )


def test_extreme_elements_never_raise_or_produce_nan(spark):
    line_pairs = [
        element_lines(
            inclination=inclination,
            eccentricity=eccentricity,
            motion=motion,
            bstar=bstar,
        )
        for inclination in (0, 63.4349, 180, 999.9999)
        for eccentricity in (0, 1e-4, 0.5, 0.995, 0.9999999)
        for motion in (0, 1e-8, 1, 2, 6.4, 17.04, 99.99999999)
        for bstar in (0, -1e8, 1e-4, 1e8)
    ]
    timestamps = F.explode(F.array(*(F.lit(at(days=days)) for days in (-30, 0, 400))))
    states = mixed_states_at(
        make_record_orbits(spark, line_pairs).withColumn("ts", timestamps)
    ).toPandas()
    assert len(states) == 3 * len(line_pairs)
    assert set(states.error) <= {0, 1, 2, 3, 4, 6}
    assert np.isfinite(states.loc[states.error == 0, list(STATE_COLS)]).all(axis=None)


def test_velocity_matches_position_derivative(spark):
    orbits = make_record_orbits(
        spark, [element_lines(eccentricity=0.02, motion=14, bstar=1e-4)]
    )
    states = ephemeris(orbits, TimeGrid.of(at(), 0.1, 0.001)).orderBy("tick").toPandas()
    derivative = np.gradient(states[list(POSITION_COLS)], 0.1, axis=0, edge_order=2)
    np.testing.assert_allclose(derivative, states[list(VELOCITY_COLS)], atol=1e-3)


def test_extra_columns_pass_through_regardless_of_name_or_type(spark):
    extra_cols = {
        "t": F.lit(-1),
        "node": F.lit("n1"),
        "odd name": F.expr("map(1, 2)"),
        "ts": F.lit(at(hours=1)),
    }
    row = states_at(
        make_record_orbits(spark, [element_lines()]).withColumns(extra_cols)
    ).first()
    assert (row.t, row.node, row["odd name"]) == (-1, "n1", {1: 2})
    assert row.x_km == pytest.approx(
        reference_states([element_lines()], [at(hours=1)]).x_km[0]
    )


def test_ephemeris_at_deduplicates_timestamps_and_drops_nulls(spark):
    line_pairs = [element_lines(), UNUSUAL_ORBITS["eccentric"]]
    timestamps = [at(seconds=k**2 / 7) for k in range(1200)]
    times_df = spark.createDataFrame(
        [(ts,) for ts in [*timestamps, *timestamps[:9], None]], "instant timestamp"
    )
    states = (
        ephemeris_at(make_record_orbits(spark, line_pairs), times_df)
        .orderBy("rec_no", "ts")
        .toPandas()
    )
    np.testing.assert_allclose(
        states[list(STATE_COLS)],
        reference_states(line_pairs, timestamps)[list(STATE_COLS)],
        atol=1e-6,
    )


def test_resonant_states_on_grid_match_states_at_individual_timestamps(spark):
    orbits = make_record_orbits(
        spark,
        [
            *RESONANT_ORBITS,
            element_lines(epoch=at(days=-900), inclination=12, motion=1.003),
        ],
    )
    on_grid = deep_space_ephemeris(orbits, TimeGrid.of(at(days=-3), 7200, 6)).select(
        "rec_no", "ts", "error", *STATE_COLS
    )
    by_timestamp = mixed_states_at(
        on_grid.select("rec_no", "ts").join(orbits, "rec_no")
    ).select(*on_grid.columns)
    assert on_grid.count() == 3 * 72
    assert_same_rows(on_grid.toArrow(), by_timestamp.toArrow())

    times_df = spark.createDataFrame(on_grid.select("rec_no", "ts").toArrow()).join(
        orbits, "rec_no"
    )
    legs = times_df.groupBy(
        *orbits.columns, timestamp_to_leg("ts").alias("leg_no")
    ).agg(F.collect_list("ts").alias("ts"))
    by_leg = propagate_legs(legs, lambda df: df.withColumn("ts", F.explode("ts")))
    assert_same_rows(on_grid.toArrow(), by_leg.select(*on_grid.columns).toArrow())


def test_resonant_orbits_are_smooth_across_leg_boundaries(spark):
    grid = TimeGrid.of(at(days=-2) - timedelta(minutes=1), 10, 4.01)
    states = (
        with_geodetic(
            deep_space_ephemeris(make_record_orbits(spark, RESONANT_ORBITS), grid)
        )
        .orderBy("tick")
        .toPandas()
    )
    for _, orbit in states.groupby("rec_no"):
        assert len(orbit) == grid.n_ticks
        assert np.abs(np.diff(orbit[list(POSITION_COLS)], n=5, axis=0)).max() < 1e-4
    geostationary = states[states.rec_no == 0]
    assert np.ptp(geostationary.lon_deg) < 0.5
    assert geostationary.alt_km.between(35_700, 35_900).all()


def test_deep_space_orbits_stay_between_perigee_and_apogee(spark, data_dir):
    query = """WITH $catalog, samples AS (SELECT *, epoch_us AS us FROM orbits), $states
        SELECT count(found.x_km) AS n, min(r / axis_km / (1 - eccentricity)) AS low,
            max(r / axis_km / (1 + eccentricity)) AS high
        FROM states LEFT JOIN (SELECT *, sqrt(x_km ^ 2 + y_km ^ 2 + z_km ^ 2) AS r FROM result) found
            USING (source, rec_no)
        WHERE states.error = 100 GROUP BY source, rec_no"""
    records = run_sql(
        data_dir, query, result=ephemeris_deep_space(spark, data_dir).toArrow()
    ).to_pandas()
    assert len(records) and (records.n == 720).all()
    assert records.low.min() > 0.97 and records.high.max() < 1.03
