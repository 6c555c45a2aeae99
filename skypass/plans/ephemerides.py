"""Jobs that build ephemeris tables and derive region-independent results from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skypass.columns import (
    ELEMENT_COLS,
    POSITION_COLS,
    RECORD_COLS,
    RECORD_KEY_COLS,
    STATE_COLS,
)
from skypass.operators.ephemeris import (
    deep_space_ephemeris,
    ephemeris,
    split_by_model,
    states_at,
    trajectory,
)
from skypass.operators.geodesy import with_geodetic
from skypass.operators.near_earth import OK
from skypass.operators.overflights import summarize_samples
from skypass.operators.records import decode_records
from skypass.operators.thinning import downsample
from skypass.operators.timegrid import TimeGrid
from skypass.plans import standard
from skypass.sources.parquet import store
from skypass.sources.scratch import new_scratch_path
from skypass.sources.tables import read_table

_EPHEMERIS_COLUMNS = (*RECORD_COLS, "ts", "tsince_min", "error", *STATE_COLS)


def epoch_states(line_pairs: DataFrame) -> DataFrame:
    """Replace the lines of each valid TLE with its ``sat_id``, ``epoch``, and error code and state at that epoch.

    ``line_pairs`` is any DataFrame with ``line1`` and ``line2`` columns, such as one built from a list by
    :func:`skypass.operators.records.records_from_pairs`.
    """
    orbits = decode_records(line_pairs, ["sat_id", *ELEMENT_COLS]).drop(
        "line1", "line2"
    )
    passthrough_cols = [name for name in orbits.columns if name not in ELEMENT_COLS]
    return states_at(orbits.withColumn("ts", F.col("epoch"))).select(
        *passthrough_cols, "epoch", "error", *STATE_COLS
    )


def find_first_failures(orbits: DataFrame, grid: TimeGrid) -> DataFrame:
    """Return the first failure time, error code and last valid altitude of orbits that propagate at tick 0 but fail later.

    The altitude is recomputed for the few failing orbits, which avoids sorting all samples.
    """
    failures = (
        ephemeris(orbits, grid, state=())
        .where(F.col("error") != OK)
        .groupBy(*RECORD_KEY_COLS)
        .agg(
            F.min("tick").alias("fail_tick"),
            F.min_by("error", "tick").alias("fail_error"),
        )
        .where("fail_tick > 0")
    )
    last_valid_samples = orbits.join(failures, list(RECORD_KEY_COLS)).withColumn(
        "ts", grid.ts(F.col("fail_tick") - 1)
    )
    return with_geodetic(states_at(last_valid_samples)).select(
        *RECORD_COLS,
        grid.ts(F.col("fail_tick")).alias("fail_ts"),
        F.col("fail_error").alias("error"),
        F.col("alt_km").alias("last_alt_km"),
    )


def store_thinned_ephemeris(
    orbits: DataFrame, grid: TimeGrid, tolerance_km: float, path: str
) -> DataFrame:
    """Write only the samples needed to reconstruct all positions within ``tolerance_km`` by linear interpolation."""
    downsampled = downsample(trajectory(orbits, grid), RECORD_COLS, grid, tolerance_km)
    return store(
        downsampled.select(
            *RECORD_COLS, grid.ts(F.col("tick")).alias("ts"), *POSITION_COLS
        ),
        path,
    )


def ephemeris_near_earth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the position, velocity and error code of every catalogue record at one-minute steps over three hours."""
    return ephemeris(
        standard.load_catalog_orbits(spark, data_dir), standard.QUICK_LOOK
    ).select(*_EPHEMERIS_COLUMNS)


def ephemeris_deep_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five days of states for the geostationary, navigation and highly elliptical satellites."""
    _, deep_space_orbits = split_by_model(standard.load_catalog_orbits(spark, data_dir))
    grid = TimeGrid.of(standard.START, step_seconds=600, days=5)
    return deep_space_ephemeris(deep_space_orbits.drop("model"), grid).select(
        *_EPHEMERIS_COLUMNS
    )


def element_set_epoch_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the state vector of every valid element set at its own epoch."""
    element_sets = read_table(spark, data_dir, "element_sets")
    return epoch_states(
        element_sets.select("set_id", "object_id", "line1", "line2").distinct()
    )


def sample_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all samples of the five-day forecast by day and error code."""
    return summarize_samples(
        ephemeris(
            standard.load_catalog_orbits(spark, data_dir), standard.FORECAST, state=()
        )
    )


def decay_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the satellites whose propagation starts to fail within sixty days, at hourly resolution."""
    grid = TimeGrid.of(standard.START, step_seconds=3600, days=60)
    return find_first_failures(standard.load_catalog_orbits(spark, data_dir), grid)


def ephemeris_thinning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample three hours of ten-second positions with an interpolation tolerance of 5 km."""
    orbits = standard.load_catalog_orbits(spark, data_dir)
    grid = TimeGrid.of(standard.START, step_seconds=10, days=0.125)
    return store_thinned_ephemeris(
        orbits, grid, tolerance_km=5, path=new_scratch_path(spark, "thinned-ephemeris")
    )
