"""Tests for trained and fitted models, evaluated on held-out data."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skypass.columns import ELEMENT_COLS, POSITION_COLS
from skypass.operators.ephemeris import ephemeris
from skypass.operators.timegrid import TimeGrid
from skypass.operators.versions import (
    OBJECT_KEY,
    get_all_versions,
    get_current_versions,
)
from skypass.plans.accuracy import version_misses
from skypass.plans.anomalies import score_versions
from skypass.plans.learning import OBJECT_TYPES, classify_objects, fit_error_model
from skypass.plans.orbit_fitting import fit_orbits
from skypass.plans.population import cluster_orbits, orbit_clusters
from skypass.sources.tables import read_table
from tests.builders import (
    at,
    element_lines,
    element_set,
    reference_states,
    make_object_orbits,
    position_fix,
    make_table_df,
)
from tests.compare import assert_same_rows, run_sql


def test_classifier_is_accurate_without_test_label_leakage(spark, sample_dir, tmp_path):
    orbits = get_current_versions(read_table(spark, sample_dir, "element_sets"))
    objects = read_table(spark, sample_dir, "space_objects")
    predictions = (
        classify_objects(orbits, objects, str(tmp_path / "one"))
        .orderBy("object_id")
        .toPandas()
    )
    test_set = predictions[predictions.split == "test"]
    is_correct = test_set.predicted_type == test_set.object_type
    assert (
        len(predictions) == orbits.count()
        and predictions.predicted_type.isin(OBJECT_TYPES).all()
    )
    assert (test_set.object_id % 5 == 0).all() and is_correct.mean() >= 0.8
    report = (
        spark.read.parquet(str(tmp_path / "one" / "accuracy"))
        .select("object_type", "accuracy")
        .collect()
    )
    assert dict(report) == pytest.approx(
        is_correct.groupby(test_set.object_type).mean().to_dict()
    )

    relabelled = objects.withColumn(
        "object_type", F.expr("if(object_id % 5 = 0, 'debris', object_type)")
    )
    rerun = (
        classify_objects(orbits.repartition(7), relabelled, str(tmp_path / "two"))
        .orderBy("object_id")
        .toPandas()
    )
    assert rerun.predicted_type.equals(predictions.predicted_type)


@pytest.mark.parametrize(("labelled_id", "expected"), [(5, None), (6, "payload")])
def test_classifier_with_zero_or_one_training_example(
    spark, tmp_path, labelled_id, expected
):
    element_sets = make_table_df(
        spark,
        "element_sets",
        [element_set(k, k, element_lines(motion=k % 7)) for k in (5, 6, 7)],
    )
    objects = make_table_df(
        spark,
        "space_objects",
        [(labelled_id, None, None, "payload"), (7, None, None, "Debris")],
    )
    predictions = classify_objects(
        get_current_versions(element_sets), objects, str(tmp_path)
    ).collect()
    assert [row.predicted_type for row in predictions] == [expected] * 3


def test_error_model_beats_training_mean_baseline(spark, sample_dir, tmp_path):
    misses = version_misses(
        read_table(spark, sample_dir, "element_sets"), max_age_days=7
    )
    predictions = fit_error_model(misses, str(tmp_path)).toArrow()
    expected_sql = "WITH $version_misses SELECT *, if(object_id % 5 = 0, 'test', 'train') AS split FROM misses"
    assert_same_rows(
        predictions.drop_columns("predicted_km"), run_sql(sample_dir, expected_sql)
    )

    rows = predictions.to_pandas()
    actual = np.log1p(rows.miss_km)
    is_test = rows.split == "test"
    model_rmse = np.sqrt(((actual - np.log1p(rows.predicted_km))[is_test] ** 2).mean())
    baseline_rmse = np.sqrt(((actual[is_test] - actual[~is_test].mean()) ** 2).mean())
    assert (
        rows.predicted_km.between(0, 1e300).all() and model_rmse <= 0.9 * baseline_rmse
    )
    report = spark.read.parquet(str(tmp_path / "error")).first()
    assert tuple(report) == pytest.approx((is_test.sum(), model_rmse, baseline_rmse))


def test_clusters_are_compact_and_deterministic(spark, sample_dir):
    first, second = (
        orbit_clusters(spark, sample_dir).orderBy("object_id").toPandas()
        for _ in range(2)
    )
    z_scores = first[["z_motion", "z_eccentricity", "z_inclination"]]
    np.testing.assert_allclose(
        [z_scores.mean(), z_scores.std(ddof=0)], [[0] * 3, [1] * 3], atol=1e-9
    )
    centroid_offsets = z_scores - z_scores.groupby(first.cluster).transform("mean")
    np.testing.assert_allclose(
        np.linalg.norm(centroid_offsets, axis=1), first.distance, atol=1e-9
    )
    assert (first.distance**2).sum() <= 0.1 * (z_scores**2).to_numpy().sum()
    assert first.cluster.between(0, 7).all() and first.cluster.equals(second.cluster)


def test_identical_orbits_form_one_cluster_with_zero_scores(spark):
    clustered = cluster_orbits(
        make_object_orbits(spark, [element_lines()] * 3), n_clusters=8
    )
    assert [tuple(row) for row in clustered.drop("object_id").collect()] == [
        (0, 0, 0, 0, 0)
    ] * 3


def test_flags_injected_errors_but_not_burns_decay_or_adjacent_versions(spark):
    rng = random.Random(1)
    injected_errors = {
        (0, 5): ("motion", 0.01),
        (1, 11): ("inclination", 0.3),
        (2, 0): ("raan", 2),
        (3, 7): ("eccentricity", 5e-4),
    }
    rows = []
    for object_id in range(12):
        for day in range(12):
            burn = -0.02 * (object_id == 4 and day >= 8)
            decay = 4e-4 * day**2 * (object_id == 5)
            elements = {
                "motion": 15 + rng.gauss(0, 2e-5) + burn + decay,
                "inclination": 51.6 + rng.gauss(0, 3e-4),
                "raan": 20 - 4.6 * day + rng.gauss(0, 1e-3),
                "eccentricity": 0.001 + rng.gauss(0, 2e-6),
            }
            name, error = injected_errors.get((object_id, day), ("raan", 0))
            elements[name] += error
            rows.append(
                element_set(
                    100 * object_id + day,
                    object_id,
                    element_lines(epoch=at(days=day), **elements),
                )
            )
    rows.append(element_set(9900, 99, element_lines(motion=0)))

    scored = score_versions(
        get_all_versions(make_table_df(spark, "element_sets", rows * 2)), threshold=10
    ).collect()
    assert len(scored) == len(rows)
    assert {row.set_id: row.worst_feature for row in scored if row.is_anomaly} == {
        5: "axis_km",
        111: "inclination_deg",
        200: "raan_deg",
        307: "eccentricity",
    }
    assert [row.score for row in scored if row.object_id == 99] == [None]


def test_fitted_orbits_predict_the_day_after_their_fixes(spark):
    rng = random.Random(2)
    true_elements = [
        {"anomaly": 40, "raan": 10, "motion": 15.0, "bstar": 2e-4},
        {
            "anomaly": 40,
            "raan": 10,
            "motion": 13.0,
            "eccentricity": 0.0,
            "inclination": 0.01,
        },
        {"anomaly": 40, "raan": 10, "motion": 1.0027, "inclination": 3},
        {"anomaly": 40, "raan": 10, "motion": 14.0, "inclination": 98},
    ]
    # The last orbit was raised after its elements were issued, so its prediction drifts by thousands of kilometres.
    motion_errors = [1e-4, -1e-4, 1e-5, 0.02]
    issued_lines = [
        element_lines(
            **elements
            | {"anomaly": 40.05, "raan": 10.01, "motion": elements["motion"] + error}
        )
        for elements, error in zip(true_elements, motion_errors, strict=True)
    ]

    def propagate(orbits):
        grid = TimeGrid.of(at(), 1700, 4)
        states = ephemeris(
            orbits.select("object_id", *ELEMENT_COLS), grid, OBJECT_KEY, deep_space=True
        )
        return states.orderBy("object_id", "ts").toArrow().to_pandas()

    true_states = propagate(
        make_object_orbits(
            spark, [element_lines(**elements) for elements in true_elements]
        )
    )
    fixes = []
    for row in true_states[true_states.ts < at(days=3)].itertuples():
        noise_km = 3000 if rng.random() < 0.08 else 0.05
        position = [
            getattr(row, name) + rng.gauss(0, noise_km) for name in POSITION_COLS
        ]
        fixes.append(
            position_fix(
                row.Index, row.object_id, row.ts.to_pydatetime(), position, frame="teme"
            )
        )
    element_sets = [
        element_set(k, k, lines)
        for k, lines in enumerate([*issued_lines, element_lines()])
    ]

    versions = get_current_versions(make_table_df(spark, "element_sets", element_sets))
    fitted = spark.createDataFrame(
        fit_orbits(
            versions, make_table_df(spark, "position_fixes", fixes * 2)
        ).toArrow()
    )
    assert [row.status for row in fitted.orderBy("object_id").collect()] == [
        "corrected"
    ] * 4 + ["too_few_fixes"]
    assert fitted.where("object_id = 4").first().mean_anomaly_deg == 40
    errors_km = np.linalg.norm(
        propagate(fitted.where("object_id < 4"))[list(POSITION_COLS)]
        - true_states[list(POSITION_COLS)],
        axis=1,
    )
    assert errors_km[true_states.ts >= at(days=3)].max() < 0.5

    measured = np.array([fix[5:8] for fix in fixes if fix[1] == 0])
    predicted = propagate(fitted.where("object_id = 0"))[list(POSITION_COLS)][
        : len(measured)
    ]
    is_usable = np.linalg.norm(measured, axis=1) >= 6000
    median_km = np.median(np.linalg.norm(predicted - measured, axis=1)[is_usable])
    assert fitted.where("object_id = 0").first().miss_after_km == pytest.approx(
        median_km, rel=1e-5
    )


def test_fit_uses_fixes_months_from_epoch_and_reports_failure_status(spark):
    true_elements = {"epoch": at(days=-90), "motion": 14.0}
    states = reference_states(
        [element_lines(**true_elements)], [at(minutes=17 * k) for k in range(5)]
    )
    fixes = [
        position_fix(
            10 * object_id + s.Index,
            object_id,
            s.ts.to_pydatetime(),
            (s.x_km, s.y_km, s.z_km),
            frame="teme",
        )
        for object_id, n_fixes in enumerate((5, 4, 5))
        for s in states[:n_fixes].itertuples()
    ]
    issued_lines = [element_lines(anomaly=40.1, **true_elements)] * 2 + [
        element_lines(motion=18.5)
    ]
    element_sets = [element_set(k, k, lines) for k, lines in enumerate(issued_lines)]
    versions = get_current_versions(make_table_df(spark, "element_sets", element_sets))
    fitted = (
        fit_orbits(versions, make_table_df(spark, "position_fixes", fixes))
        .orderBy("object_id")
        .collect()
    )
    assert [row.status for row in fitted] == [
        "corrected",
        "too_few_fixes",
        "model_failure",
    ]
    assert [row.n_fixes for row in fitted] == [5, 4, 5]
    assert (
        fitted[0].converged
        and fitted[0].miss_before_km > 10 > 1 > fitted[0].miss_after_km
    )
