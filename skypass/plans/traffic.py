"""Per-region reports on which satellites pass over and when.

Each report starts from hits that are still partitioned by satellite and pre-aggregates them before shuffling by
region. This avoids skew when one region accounts for a large share of the hits.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skypass.columns import RECORD_COLS, RECORD_KEY_COLS
from skypass.functions.scalars import normalize_label
from skypass.functions.shapes import convex_hull_contains
from skypass.functions.time import MICROS_PER_HOUR, MICROS_PER_SECOND, period_index
from skypass.operators.ephemeris import ground_track
from skypass.operators.overflights import region_hits
from skypass.operators.regions import join_regions
from skypass.operators.runs import group_consecutive_ticks
from skypass.operators.timegrid import TimeGrid
from skypass.operators.versions import OBJECT_KEY
from skypass.plans import standard
from skypass.sources.tables import read_table

# Accuracy for percentile_approx; the relative rank error is 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def find_passes(hits: DataFrame, grid: TimeGrid) -> DataFrame:
    """Return one row per pass of a record over a region. ``clipped`` flags passes at either end of the grid."""
    runs = group_consecutive_ticks(
        hits,
        ["sat_id", "region_id", *RECORD_KEY_COLS],
        F.min("alt_km").alias("min_alt_km"),
    )
    return runs.select(
        "region_id",
        *RECORD_COLS,
        grid.ts(F.col("first_tick")).alias("entry_ts"),
        grid.ts(F.col("last_tick")).alias("exit_ts"),
        "n_ticks",
        "min_alt_km",
        ((F.col("first_tick") == 0) | (F.col("last_tick") == grid.n_ticks - 1)).alias(
            "clipped"
        ),
    )


def compute_coverage(hits: DataFrame, boxes: DataFrame, grid: TimeGrid) -> DataFrame:
    """Compute each region's number of ticks with a satellite overhead, its coverage gaps and its peak load."""
    loads = hits.groupBy("region_id", "tick").agg(F.count("*").alias("load"))
    # A zero-load sentinel tick just past the grid closes the last gap and keeps regions with no hits in the output.
    sentinels = boxes.select(
        "region_id", F.lit(grid.n_ticks).alias("tick"), F.lit(0).alias("load")
    )
    prev_tick = F.lag("tick", default=-1).over(
        Window.partitionBy("region_id").orderBy("tick")
    )
    is_covered = F.col("load") > 0
    peak = F.min(F.when(is_covered, F.struct(-F.col("load"), "tick")))
    return (
        loads.unionByName(sentinels)
        .withColumn("gap", F.col("tick") - prev_tick - 1)
        .groupBy("region_id")
        .agg(
            F.count_if(is_covered).alias("n_covered"),
            F.count_if(F.col("gap") > 0).alias("n_gaps"),
            F.expr(
                f"max(gap) * {grid.step_us} div {MICROS_PER_SECOND} AS longest_gap_s"
            ),
            F.max("load").alias("peak_load"),
            grid.ts(peak["tick"]).alias("peak_ts"),
        )
    )


def compute_hourly_traffic(
    hits: DataFrame, boxes: DataFrame, grid: TimeGrid
) -> DataFrame:
    """Count hits, distinct records and cumulative distinct records per region and UTC hour of the grid."""
    record_counts = hits.groupBy(
        *RECORD_COLS, "region_id", period_index("ts", MICROS_PER_HOUR).alias("hour")
    ).count()
    first_seen_hour = F.min("hour").over(
        Window.partitionBy("sat_id", "region_id", *RECORD_KEY_COLS)
    )
    hourly_counts = (
        record_counts.withColumn("is_new", F.col("hour") == first_seen_hour)
        .groupBy("region_id", "hour")
        .agg(
            F.sum("count").alias("n_hits"),
            F.count("*").alias("n_records"),
            F.count_if("is_new").alias("n_new"),
        )
    )
    first_hour, last_hour = (
        F.lit(us // MICROS_PER_HOUR).cast("long")
        for us in (grid.start_us, grid.end_us - grid.step_us)
    )
    all_hours = boxes.select(
        "region_id",
        F.explode(F.sequence(first_hour, F.greatest(first_hour, last_hour))).alias(
            "hour"
        ),
    )
    return (
        all_hours.join(hourly_counts.hint("merge"), ["region_id", "hour"], "left")
        .fillna(0, ["n_hits", "n_records", "n_new"])
        .select(
            "region_id",
            F.timestamp_micros(F.col("hour") * MICROS_PER_HOUR).alias("hour_ts"),
            "n_hits",
            "n_records",
            F.sum("n_new")
            .over(Window.partitionBy("region_id").orderBy("hour"))
            .alias("n_seen"),
        )
    )


def get_top_visitors(hits: DataFrame, places: int) -> DataFrame:
    """Return the top ``places`` records per region by hit count. Spark applies the limit per task before shuffling."""
    totals = hits.groupBy("region_id", *RECORD_COLS).agg(
        F.count("*").alias("n_hits"), F.min("ts").alias("first_ts")
    )
    rank = F.row_number().over(
        Window.partitionBy("region_id").orderBy(F.desc("n_hits"), *RECORD_KEY_COLS)
    )
    ranked = totals.select(
        "region_id", rank.alias("place"), *RECORD_COLS, "n_hits", "first_ts"
    )
    return ranked.where(F.col("place") <= places)


def count_polygon_hits(hits: DataFrame) -> DataFrame:
    """Count the bounding box hits per region and record, and those also inside the convex hull of ``corners``."""
    in_hull = convex_hull_contains(F.col("corners"), F.col("lat_deg"), F.col("lon_deg"))
    return hits.groupBy("region_id", *RECORD_COLS).agg(
        F.count("*").alias("n_box_hits"),
        F.sum(in_hull.cast("long")).alias("n_shape_hits"),
    )


def estimate_altitude_quantiles(
    hits: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each region's hit count and approximate altitude quantiles, with one column per entry in ``quantiles``."""
    estimates = F.percentile_approx(
        "alt_km", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    region_stats = hits.groupBy("region_id").agg(
        F.count("*").alias("n_hits"), estimates.alias("estimates")
    )
    return region_stats.select(
        "region_id",
        "n_hits",
        *(F.col("estimates")[i].alias(name) for i, name in enumerate(quantiles)),
    )


def compute_operator_totals(hits: DataFrame, objects: DataFrame) -> DataFrame:
    """Count hits and objects per operator and region. A null in either column marks a rollup over that column.

    In rollups over regions, an object that is over several regions at the same tick is counted once.
    """
    is_first = (
        F.row_number().over(
            Window.partitionBy("object_id", "tick").orderBy("region_id")
        )
        == 1
    )
    object_counts = (
        hits.select("object_id", "region_id", is_first.alias("is_first"))
        .selectExpr(
            "object_id",
            "explode(if(is_first, array(region_id, NULL), array(region_id))) AS region_id",
        )
        .groupBy("object_id", "region_id")
        .count()
    )
    return (
        object_counts.join(
            objects.select("object_id", "operator_name"), "object_id", "left"
        )
        .withColumn("operator_name", normalize_label("operator_name"))
        .groupingSets(
            [["operator_name", "region_id"], ["region_id"]],
            "operator_name",
            "region_id",
        )
        .agg(F.sum("count").alias("n_hits"), F.count("*").alias("n_objects"))
    )


def day_hits(spark: SparkSession, data_dir: str, *passthrough_cols: str) -> DataFrame:
    """Return one day of hits for every catalogue record and watch region."""
    boxes = standard.load_watch_boxes(spark, data_dir, *passthrough_cols)
    return region_hits(
        standard.load_catalog_orbits(spark, data_dir), standard.DAY_PLAN, boxes
    )


def region_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day's pass schedule: when each satellite enters and leaves each region."""
    return find_passes(day_hits(spark, data_dir), standard.DAY_PLAN)


def region_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's satellite coverage for the day, including its longest gap and peak minute."""
    return compute_coverage(
        day_hits(spark, data_dir),
        standard.load_watch_boxes(spark, data_dir),
        standard.DAY_PLAN,
    )


def region_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's hourly traffic, with a cumulative count of distinct satellites."""
    return compute_hourly_traffic(
        day_hits(spark, data_dir),
        standard.load_watch_boxes(spark, data_dir),
        standard.DAY_PLAN,
    )


def region_top_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five satellites that spend the most time over each region during the day."""
    return get_top_visitors(day_hits(spark, data_dir), places=5)


def polygon_overflights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of the day's bounding box hits fall inside the convex hull of each region's corners."""
    return count_polygon_hits(day_hits(spark, data_dir, "corners"))


def approx_altitude_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of satellite altitude over each region."""
    return estimate_altitude_quantiles(
        day_hits(spark, data_dir),
        {"p05_alt_km": 0.05, "p50_alt_km": 0.5, "p95_alt_km": 0.95},
    )


def operator_region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day's hit and object counts by satellite operator and region."""
    track = ground_track(
        standard.load_object_orbits(spark, data_dir), standard.DAY_PLAN, OBJECT_KEY
    )
    hits = join_regions(track, standard.load_watch_boxes(spark, data_dir))
    return compute_operator_totals(hits, read_table(spark, data_dir, "space_objects"))
