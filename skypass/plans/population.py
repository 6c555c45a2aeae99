"""Distribution and clustering of the current orbit population."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skypass.functions.earth import apogee_km, perigee_km
from skypass.functions.vectors import distance, vector
from skypass.operators.joins import lookup_join
from skypass.operators.training import repeatable_rows
from skypass.operators.versions import OBJECT_KEY, get_current_versions
from skypass.sources.scratch import materialize
from skypass.sources.tables import read_table

_Z_SCORE_COLS = {
    "z_motion": "mean_motion_rev_day",
    "z_eccentricity": "eccentricity",
    "z_inclination": "inclination_deg",
}

# K-means converges to a local optimum, so train with several seeds and keep the lowest-cost model.
_SEEDS = (1, 2, 3)


def count_by_shell_and_band(
    orbits: DataFrame, shell_km: int, band_deg: int
) -> DataFrame:
    """Count objects by perigee shell and inclination band, with shell subtotals (null band) and a total (both null)."""
    binned = orbits.where("mean_motion_rev_day > 0").withColumns(
        {
            "shell_km": F.floor(perigee_km() / shell_km) * shell_km,
            "band_deg": (F.floor(F.col("inclination_deg") / band_deg) * band_deg).cast(
                "int"
            ),
        }
    )
    return binned.rollup("shell_km", "band_deg").agg(
        F.count("*").alias("n_objects"),
        F.avg("eccentricity").alias("mean_eccentricity"),
        F.max(apogee_km()).alias("max_apogee_km"),
    )


def _standardize_features(orbits: DataFrame) -> DataFrame:
    stats = (
        F.struct(F.avg(name), F.stddev_pop(name), F.min(name) < F.max(name))
        for name in _Z_SCORE_COLS.values()
    )
    z_scores = (
        ((F.col(name) - mean) / stddev if has_variance else F.lit(0.0)).alias(z_col)
        for (z_col, name), (mean, stddev, has_variance) in zip(
            _Z_SCORE_COLS.items(), orbits.agg(*stats).first(), strict=True
        )
    )
    return orbits.select("object_id", *z_scores)


def cluster_orbits(orbits: DataFrame, n_clusters: int) -> DataFrame:
    """Return each object's z-scores, its k-means ``cluster``, and its ``distance`` from the cluster centroid."""
    orbits = materialize(
        orbits.select("object_id", *_Z_SCORE_COLS.values()), "clustered-orbits"
    )
    features = _standardize_features(orbits).withColumn(
        "features", array_to_vector(F.array(*_Z_SCORE_COLS))
    )
    with repeatable_rows(features, OBJECT_KEY) as (training_df, n_rows):
        candidates = (
            KMeans(k=n_clusters, seed=seed, tol=1e-2, predictionCol="cluster").fit(
                training_df
            )
            for seed in _SEEDS
        )
        model = (
            min(
                candidates,
                key=lambda candidate: float(f"{candidate.summary.trainingCost:.6g}"),
            )
            if n_rows
            else None
        )
    clustered = (
        model.transform(features) if model else features.withColumn("cluster", F.lit(0))
    )

    centroids = clustered.groupBy("cluster").agg(
        *(F.avg(z_col).alias(f"mean_{z_col}") for z_col in _Z_SCORE_COLS)
    )
    return lookup_join(
        clustered, centroids, ["cluster"], salt=OBJECT_KEY, lookup_rows=n_clusters
    ).select(
        "object_id",
        *_Z_SCORE_COLS,
        "cluster",
        distance(vector(_Z_SCORE_COLS), vector(_Z_SCORE_COLS, "mean_")).alias(
            "distance"
        ),
    )


def orbit_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the current population in 100 km perigee and 10 degree inclination bins, to show congested orbits."""
    return count_by_shell_and_band(
        get_current_versions(read_table(spark, data_dir, "element_sets")),
        shell_km=100,
        band_deg=10,
    )


def orbit_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the current orbits into eight clusters by mean motion, eccentricity and inclination."""
    return cluster_orbits(
        get_current_versions(read_table(spark, data_dir, "element_sets")), n_clusters=8
    )
