"""Models trained on the element set archive and evaluated on held-out objects."""

import logging

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skypass.functions.earth import apogee_km, perigee_km
from skypass.functions.scalars import clamp
from skypass.operators.joins import lookup_join
from skypass.operators.training import repeatable_rows, assign_split
from skypass.operators.versions import OBJECT_KEY, get_current_versions
from skypass.plans.accuracy import version_misses
from skypass.sources.parquet import store
from skypass.sources.scratch import materialize, new_scratch_path
from skypass.sources.tables import read_table

log = logging.getLogger(__name__)

OBJECT_TYPES = ("payload", "rocket_body", "debris")

_NO_ORBIT_KM = 1e9


def _write_report(metrics: DataFrame, path: str, title: str) -> None:
    """Write a small metrics table and log its rows."""
    for row in store(metrics, path).take(len(OBJECT_TYPES)):
        log.info("%s: %s", title, row.asDict())


def _type_features() -> Column:
    altitudes = (
        F.coalesce(altitude, F.lit(_NO_ORBIT_KM))
        for altitude in (perigee_km(), apogee_km())
    )
    return F.array(
        "mean_motion_rev_day",
        "eccentricity",
        "inclination_deg",
        "bstar",
        F.abs("bstar"),
        *altitudes,
    )


def accuracy_per_label(predictions: DataFrame) -> DataFrame:
    """Return the test set size and accuracy per true object type for the output of :func:`classify_objects`."""
    is_correct = (F.col("predicted_type") == F.col("object_type")).cast("int")
    test_by_type = predictions.where("split = 'test'").groupBy("object_type")
    return test_by_type.agg(
        F.count("*").alias("n_test"), F.avg(is_correct).alias("accuracy")
    )


def classify_objects(
    orbits: DataFrame, objects: DataFrame, output_path: str
) -> DataFrame:
    """Assign every object a ``predicted_type`` using a random forest trained only on orbit and drag features.

    Predictions are written to ``output_path/labels`` and the test accuracy per type to ``output_path/accuracy``.
    """
    known_types = objects.where(F.col("object_type").isin(*OBJECT_TYPES)).select(
        "object_id", "object_type"
    )
    split = F.when(F.col("object_type").isNull(), "unlabeled").otherwise(assign_split())
    examples = orbits.join(known_types, "object_id", "left").select(
        "object_id",
        "object_type",
        split.alias("split"),
        _type_features().alias("features"),
    )
    examples = materialize(examples, "type-examples").withColumn(
        "features", array_to_vector("features")
    )

    class_names = F.lit(list(OBJECT_TYPES))
    label = F.array_position(class_names, F.col("object_type")) - 1.0
    labelled_examples = examples.where("split = 'train'").withColumn("label", label)
    with repeatable_rows(labelled_examples, OBJECT_KEY) as (train_df, n_rows):
        classifier = RandomForestClassifier(
            numTrees=60, maxDepth=7, maxBins=64, minInstancesPerNode=2, seed=1
        )
        scored = (
            classifier.fit(train_df).transform(examples)
            if n_rows
            else examples.withColumn("prediction", F.lit(None))
        )
    predicted_type = F.get(class_names, F.col("prediction").cast("int")).alias(
        "predicted_type"
    )
    predictions = store(
        scored.select("object_id", "object_type", "split", predicted_type),
        f"{output_path}/labels",
    )
    _write_report(
        accuracy_per_label(predictions),
        f"{output_path}/accuracy",
        "object type test accuracy",
    )
    return predictions


def _error_features() -> Column:
    """Build the features for forecast error, which grows linearly with age from mean motion error and quadratically from drag."""
    age = F.col("age_days")
    perigee = clamp(perigee_km(), 100.0, 10_000.0)
    drag = F.abs("bstar") * F.pow(500 / perigee, 4)
    drag_terms = (F.log1p(scale * drag * age * age) for scale in (1e2, 1e3, 1e4))
    return array_to_vector(
        F.array(age, F.log1p(age), *drag_terms, F.log(perigee), F.col("eccentricity"))
    )


def evaluate_against_baseline(predictions: DataFrame) -> DataFrame:
    """Return the test RMSE, in ln(1 + km), of :func:`fit_error_model` and of a baseline that predicts the training mean."""
    actual = F.log1p("miss_km")
    is_test = F.col("split") == "test"
    test_actual = F.when(is_test, actual)
    baseline_bias = F.avg(test_actual) - F.avg(F.when(~is_test, actual))
    return predictions.agg(
        F.count(test_actual).alias("n_test"),
        F.sqrt(F.avg(F.pow(test_actual - F.log1p("predicted_km"), 2))).alias(
            "model_rmse"
        ),
        F.sqrt(F.var_pop(test_actual) + baseline_bias * baseline_bias).alias(
            "baseline_rmse"
        ),
    )


def fit_error_model(forecast_errors: DataFrame, output_path: str) -> DataFrame:
    """Fit a ridge regression of ln(1 + ``miss_km``) and return the forecast errors with ``split`` and ``predicted_km``.

    Objects are weighted equally so that one with many versions does not dominate the fit. The test error is written
    to ``output_path/error``.
    """
    output_cols = [
        "object_id",
        "set_id",
        "later_set_id",
        "age_days",
        "miss_km",
        "split",
    ]
    element_cols = ["bstar", "eccentricity", "mean_motion_rev_day"]
    inputs = forecast_errors.withColumn("split", assign_split()).select(
        *output_cols, *element_cols
    )
    examples = materialize(inputs, "miss-examples").withColumn(
        "features", _error_features()
    )

    train_df = examples.where("split = 'train'").withColumn("label", F.log1p("miss_km"))
    if train_df.isEmpty():
        predictions = examples.select(
            *output_cols, F.lit(None).cast("double").alias("predicted_km")
        )
    else:
        weights = train_df.groupBy("object_id").agg((1 / F.count("*")).alias("weight"))
        train_df = lookup_join(
            train_df, weights, OBJECT_KEY, salt=["set_id", "later_set_id"]
        )
        model = LinearRegression(
            solver="normal", regParam=1e-3, weightCol="weight"
        ).fit(train_df)
        predicted_km = F.expm1(clamp(F.col("prediction"), 0.0, 100.0)).alias(
            "predicted_km"
        )
        predictions = model.transform(examples).select(*output_cols, predicted_km)
    _write_report(
        evaluate_against_baseline(predictions),
        f"{output_path}/error",
        "forecast miss test error",
    )
    return predictions


def object_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on orbit features and label every object as a payload, rocket body or debris."""
    orbits = get_current_versions(read_table(spark, data_dir, "element_sets"))
    return classify_objects(
        orbits,
        read_table(spark, data_dir, "space_objects"),
        new_scratch_path(spark, "object-types"),
    )


def prediction_error_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model that predicts forecast error up to a week ahead from the element set and the forecast horizon."""
    forecast_errors = version_misses(
        read_table(spark, data_dir, "element_sets"), max_age_days=7
    )
    return fit_error_model(forecast_errors, new_scratch_path(spark, "miss-model"))
