"""Tests for resonance integrator accuracy, resuming from stored states, and incremental drift outlooks."""

import numpy as np
import pytest
from numpy.polynomial import Legendre
from pyspark.sql import functions as F

from skypass.columns import ELEMENT_COLS, POSITION_COLS
from skypass.functions.earth import J2
from skypass.operators.deep_space import resonance_states
from skypass.operators.ephemeris import deep_space_ephemeris, filter_successful
from skypass.operators.geodesy import with_geodetic
from skypass.operators.near_earth import KE
from skypass.operators.timegrid import SPAN, TimeGrid, with_span, with_whole_grid
from skypass.plans.outlook import DriftOutlook, get_geosynchronous_orbits
from skypass.sources.scratch import materialize
from tests.builders import (
    at,
    element_lines,
    element_set,
    make_record_orbits,
    make_table_df,
)

# Degree, order, amplitude and phase of the resonant tesseral harmonics, keyed by revolutions per day.
HARMONICS = {
    1: [
        (2, 2, 1.7891679e-6, 5.7686396),
        (3, 1, 2.1460748e-6, 0.1313091),
        (3, 3, 2.2123015e-7, 1.1234426),
    ],
    2: [
        (2, 2, 1.7891679e-6, 5.7686396),
        (3, 2, 3.7393792e-7, -0.6183873),
        (4, 4, 7.3636953e-9, 1.8014998),
        (5, 2, 1.1428639e-7, -0.5199633),
        (5, 4, 2.1765803e-9, 2.8400935),
    ],
}
ORBITS = [
    *(
        {"inclination": 0.05, "eccentricity": 0, "motion": 1.0027, "anomaly": angle}
        for angle in (0, 100, 200)
    ),
    {"inclination": 14, "eccentricity": 0.01, "motion": 0.99},
    {"inclination": 55, "eccentricity": 0.07, "motion": 1.0027},
    *(
        {"inclination": 63.4, "eccentricity": e, "perigee": 270, "motion": 2.0056}
        for e in (0.6, 0.69, 0.71, 0.74)
    ),
    {
        "inclination": 50,
        "eccentricity": 0.68,
        "perigee": 200,
        "motion": 2.007,
        "anomaly": 150,
    },
]


def mean_potential(longitude, perigee, a, orbit):
    """Return the tesseral potential averaged over one day's ground track, in units of mu / a (semi-major axis a)."""
    revs_per_day = round(orbit["motion"])
    e = orbit["eccentricity"]
    incl = np.radians(orbit["inclination"])
    ecc_anomaly = np.linspace(0, 2 * np.pi * revs_per_day, 256, endpoint=False)
    radius = 1 - e * np.cos(ecc_anomaly)
    arg_lat = perigee + np.arctan2(
        np.sqrt(1 - e * e) * np.sin(ecc_anomaly), np.cos(ecc_anomaly) - e
    )
    node = (
        longitude
        - perigee * (revs_per_day == 1)
        - ecc_anomaly
        + e * np.sin(ecc_anomaly)
    ) / revs_per_day
    sin_lat = np.sin(incl) * np.sin(arg_lat)
    lon = node + np.arctan2(np.cos(incl) * np.sin(arg_lat), np.cos(arg_lat))
    return sum(
        np.mean(
            amplitude
            / (a * radius) ** n
            * poly(sin_lat)
            * (1 - sin_lat**2) ** (m / 2)
            * np.cos(m * lon - phase)
        )
        for n, m, amplitude, phase in HARMONICS[revs_per_day]
        for poly in [Legendre.basis(n).deriv(m)]
    )


def runge_kutta(orbit, longitude, mean_motion, drift, minutes):
    """Integrate Lagrange's planetary equation for the mean motion using 60 fourth-order Runge-Kutta steps."""
    a = (KE / mean_motion) ** (2 / 3)
    e = orbit["eccentricity"]
    cos_incl = np.cos(np.radians(orbit["inclination"]))
    perigee_rate = (
        0.75 * J2 * mean_motion * (5 * cos_incl**2 - 1) / (a * (1 - e * e)) ** 2
    )

    def compute_derivatives(t, state):
        perigee = np.radians(orbit.get("perigee", 30)) + perigee_rate * t
        potential_plus, potential_minus = (
            mean_potential(state[0] + step, perigee, a, orbit) for step in (1e-4, -1e-4)
        )
        return np.array(
            [
                state[1] + drift,
                -3 * mean_motion**2 * (potential_plus - potential_minus) / 2e-4,
            ]
        )

    state, h = np.array([longitude, mean_motion]), minutes / 60
    for t in h * np.arange(60):
        k1 = compute_derivatives(t, state)
        k2 = compute_derivatives(t + h / 2, state + h / 2 * k1)
        k3 = compute_derivatives(t + h / 2, state + h / 2 * k2)
        state = state + h / 6 * (
            k1 + 2 * k2 + 2 * k3 + compute_derivatives(t + h, state + h * k3)
        )
    return state


@pytest.fixture(scope="module")
def legs(spark):
    orbits = make_record_orbits(spark, [element_lines(**orbit) for orbit in ORBITS])
    return materialize(
        resonance_states(
            with_whole_grid(orbits, TimeGrid.of(at(days=-30), 3600, 60.1))
        ),
        "legs",
    )


def collect_by_leg(states):
    return {
        (row.rec_no, row.resonance.n_legs): tuple(row.resonance[1:])
        for row in states.collect()
    }


def test_states_30_days_from_epoch_match_gravity_field_integration(legs):
    states = collect_by_leg(legs)
    assert len(states) == legs.count() == len(ORBITS) * 121
    for rec_no, orbit in enumerate(ORBITS):
        longitude, mean_motion = states[rec_no, 0]
        lon_rate = (states[rec_no, 1][0] - states[rec_no, -1][0]) / 1440
        for n_legs in (-60, 60):
            expected, _ = runge_kutta(
                orbit, longitude, mean_motion, lon_rate - mean_motion, 720 * n_legs
            )
            linear_lon = longitude + lon_rate * 720 * n_legs
            # For eccentric orbits the model keeps only the largest terms, with fitted coefficients.
            tolerance = 0.002 if orbit["eccentricity"] < 0.05 else 0.025
            assert abs(np.degrees(expected - linear_lon)) > 0.05
            assert states[rec_no, n_legs][0] - linear_lon == pytest.approx(
                expected - linear_lon, rel=tolerance
            )


def test_integration_resumes_from_stored_state_between_epoch_and_span(legs):
    stored = legs.where("resonance.n_legs = 20").drop(*SPAN)
    perturbed = F.col("resonance").withField(
        "longitude", F.expr("resonance.longitude + if(rec_no = 0, 1, 0)")
    )
    copies = stored.withColumn("resonance", perturbed).withColumn(
        "start", F.explode(F.lit([0, 7, 8]))
    )
    grid = TimeGrid.of(at(days=-30), 5 * 86400, 61)
    spans = with_span(copies, grid.start_us, grid.step_us, F.col("start"), grid.n_ticks)
    states = collect_by_leg(legs)
    resumed = (
        resonance_states(spans).selectExpr("start", "rec_no", "resonance.*").collect()
    )
    assert len(resumed) == len(ORBITS) * (13 + 6 + 5)
    assert {row[:3] for row in resumed if row[3:] != states[row[1:3]]} == {
        (8, 0, n) for n in range(20, 61, 10)
    }


def test_long_grid_is_integrated_once_before_splitting_into_blocks(spark, capsys):
    deep_space_ephemeris(
        make_record_orbits(spark, [element_lines(**ORBITS[0])]),
        TimeGrid.of(at(), 0.1, 5),
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("aggregate(array_repeat") == 1 and plan.index(
        "Exchange"
    ) < plan.index("aggregate(array_repeat")


def test_incremental_outlook_matches_full_run_and_unwrapped_track(spark, tmp_path):
    geo_tles = [
        element_lines(epoch=at(days=-400), inclination=9, motion=1.0027),
        element_lines(epoch=at(days=4), inclination=3, motion=0.8),
        element_lines(inclination=170, motion=1.2),
        element_lines(inclination=20, eccentricity=0.9, motion=1),
        element_lines(inclination=20, eccentricity=0.9999999, motion=1),
    ]
    non_geo_tles = [
        element_lines(motion=mean_motion)
        for mean_motion in (0.79999999, 1.20000001, 15)
    ]
    rows = [
        element_set(10 + k, k, lines) for k, lines in enumerate(geo_tles + non_geo_tles)
    ]
    orbits = materialize(
        get_geosynchronous_orbits(make_table_df(spark, "element_sets", rows * 2), at()),
        "hovering",
    )
    full, incremental = (
        DriftOutlook(spark, str(tmp_path / name)) for name in ("once", "extended")
    )
    full.start(orbits, at().date(), days=9)
    incremental.start(orbits, at().date(), days=2)
    for days in (9, 9, 4):
        DriftOutlook(spark, str(tmp_path / "extended")).extend_to(days)
    full_pdf, incr_pdf = (
        outlook.read().orderBy("object_id", "day").toPandas()
        for outlook in (full, incremental)
    )
    assert orbits.count() == len(geo_tles) and full_pdf.equals(incr_pdf)

    grid = TimeGrid.of(at(), 600, 9)
    key_cols = ["object_id"]
    states = deep_space_ephemeris(
        orbits.select(*key_cols, *ELEMENT_COLS), grid, key_cols, state=POSITION_COLS
    )
    track = (
        with_geodetic(filter_successful(states))
        .toPandas()
        .sort_values([*key_cols, "tick"])
    )
    track["drift"] = track.groupby(key_cols).lon_deg.transform(
        lambda lon: np.unwrap(lon, period=360) - lon.iloc[0]
    )
    days = track.groupby([track.object_id, track.tick // 144])
    expected = [days.size(), days.lon_deg.first(), days.drift.min(), days.drift.max()]
    np.testing.assert_allclose(
        full_pdf[["n_samples", "lon_deg", "min_drift_deg", "max_drift_deg"]].T,
        expected,
        atol=1e-8,
    )
    assert full_pdf.n_samples.min() < 144 and full_pdf.min_drift_deg.min() < -720
