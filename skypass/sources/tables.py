"""Schemas and reader for the standard input tables. Each is a Parquet file or directory named after the table."""

from pyspark.sql import DataFrame, SparkSession

_CORNERS_TYPE = "array<struct<lat: double, lon: double>>"

SCHEMAS = {
    "catalog_files": "source string, received_at timestamp, content string",
    "catalog_archive": "piece_id bigint, content string",
    "element_sets": (
        "set_id bigint, object_id bigint, provider string, received_at timestamp, line1 string, line2 string"
    ),
    "position_fixes": (
        "fix_id bigint, object_id bigint, ts timestamp, received_at timestamp, frame string, "
        "x_km double, y_km double, z_km double, vx_kms double, vy_kms double, vz_kms double"
    ),
    "space_objects": "object_id bigint, object_name string, operator_name string, object_type string",
    "run_requests": (
        "request_id bigint, source string, start_ts timestamp, step_seconds double, span_days double, "
        f"regions array<{_CORNERS_TYPE}>, max_records int, cores int"
    ),
    "ground_points": "point_id bigint, ts timestamp, lat_deg double, lon_deg double",
    "watch_regions": f"region_id bigint, region_name string, corners {_CORNERS_TYPE}",
    "ground_stations": (
        "station_id bigint, station_name string, lat_deg double, lon_deg double, alt_km double, "
        "min_elevation_deg double"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
