"""Jobs that prepare ground tracks for map rendering."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skypass.columns import RECORD_COLS, RECORD_KEY_COLS, SUBPOINT_COLS
from skypass.functions.earth import great_circle_km
from skypass.operators.ephemeris import ground_track
from skypass.operators.partitioning import estimate_partitions
from skypass.plans import standard
from skypass.sources.parquet import store
from skypass.sources.scratch import new_scratch_path

# Two sorts buffer a task's points at the same time, so partitions are made this many times smaller to avoid spilling.
_POINT_WEIGHT = 8


def _cell_lower_edge(col_name: str, max_deg: int, cell_deg: int) -> Column:
    """Return the lower edge of the cell containing the coordinate. ``max_deg`` itself falls in the last cell."""
    return (
        F.least(F.floor(F.col(col_name) / cell_deg), F.lit((max_deg - 1) // cell_deg))
        * cell_deg
    ).cast("int")


def build_density_map(track: DataFrame, cell_deg: int) -> DataFrame:
    """Aggregate samples, distinct records and altitudes per map cell, pre-aggregating each record within its partition."""
    cell_cols = _cell_lower_edge("lat_deg", 90, cell_deg).alias(
        "cell_lat"
    ), _cell_lower_edge("lon_deg", 180, cell_deg).alias("cell_lon")
    record_cell_stats = track.groupBy(*RECORD_KEY_COLS, *cell_cols).agg(
        F.count("*").alias("n"),
        F.min("alt_km").alias("lowest"),
        F.sum("alt_km").alias("summed"),
    )
    return record_cell_stats.groupBy("cell_lat", "cell_lon").agg(
        F.sum("n").alias("n_samples"),
        F.count("*").alias("n_records"),
        F.min("lowest").alias("min_alt_km"),
        (F.sum("summed") / F.sum("n")).alias("mean_alt_km"),
    )


def segments(track: DataFrame) -> DataFrame:
    """Split each record's track into polylines of ``points``, breaking at missing ticks and at the antimeridian."""
    partition_cols = ("sat_id", *RECORD_KEY_COLS)
    record_window = Window.partitionBy(*partition_cols).orderBy("tick")
    lat, lon = F.col("lat_deg"), F.col("lon_deg")
    lagged_track = track.select(
        *partition_cols,
        "tick",
        "ts",
        *SUBPOINT_COLS,
        *(
            F.lag(name).over(record_window).alias(f"last_{name}")
            for name in ("tick", "lat_deg", "lon_deg")
        ),
    )
    is_contiguous = (F.col("last_tick") == F.col("tick") - 1) & (
        F.abs(lon - F.col("last_lon_deg")) <= 180
    )
    step_km = F.when(
        is_contiguous,
        great_circle_km(F.col("last_lat_deg"), F.col("last_lon_deg"), lat, lon),
    ).otherwise(0.0)
    cumulative_breaks = F.sum(F.when(is_contiguous, 0).otherwise(1)).over(
        record_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        lagged_track.withColumn("segment_no", cumulative_breaks.cast("int"))
        .groupBy(*partition_cols, "segment_no")
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count("*").alias("n_points"),
            F.sum(step_km).alias("length_km"),
            F.sort_array(F.collect_list(F.struct("ts", *SUBPOINT_COLS))).alias(
                "points"
            ),
        )
        .select(
            *RECORD_COLS,
            "segment_no",
            "start_ts",
            "end_ts",
            "n_points",
            "length_km",
            "points",
        )
    )


def ground_density_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the density of the day's ground tracks in five-degree cells."""
    return build_density_map(
        ground_track(standard.load_catalog_orbits(spark, data_dir), standard.DAY_PLAN),
        cell_deg=5,
    )


def ground_track_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the day's ground tracks as polylines for map rendering, and return the segments without their points."""
    orbits = standard.load_catalog_orbits(spark, data_dir)
    grid = standard.DAY_PLAN
    track = ground_track(
        orbits,
        grid,
        partitions=estimate_partitions(orbits, _POINT_WEIGHT * grid.n_ticks),
    )
    return store(
        segments(track), new_scratch_path(spark, "track-segments"), dense=True
    ).drop("points")
