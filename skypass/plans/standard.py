"""Start time, grids and region of the standard run, and loaders for the inputs that most jobs share."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from skypass.columns import ELEMENT_COLS
from skypass.functions.shapes import BoundingBox
from skypass.operators.records import extract_file_records, records_to_orbits
from skypass.operators.regions import bounding_boxes
from skypass.operators.timegrid import TimeGrid
from skypass.operators.versions import get_versions_as_of
from skypass.sources.tables import read_table

START = datetime(2024, 1, 1, tzinfo=UTC)
NEXT_DAY = START + timedelta(days=1)

QUICK_LOOK = TimeGrid.of(START, step_seconds=60, days=0.125)
DAY_PLAN = TimeGrid.of(START, step_seconds=60, days=1)
FORECAST = TimeGrid.of(START, step_seconds=300, days=5)

# (lat, lon) corners of the standard single region, whose bounding box covers about half the globe.
WIDE_REGION = (
    (16.66673, 103.58196),
    (69.74973, -120.64459),
    (-21.09096, -119.71009),
    (-31.32309, -147.79778),
)
WIDE_BOX = BoundingBox.around(WIDE_REGION)


def load_catalog_orbits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the orbit of every accepted record in ``catalog_files``."""
    return records_to_orbits(
        extract_file_records(read_table(spark, data_dir, "catalog_files"))
    )


def load_object_orbits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the orbit of every object, using its element set version as of ``START``."""
    return get_versions_as_of(
        read_table(spark, data_dir, "element_sets"), START
    ).select("object_id", *ELEMENT_COLS)


def load_watch_boxes(
    spark: SparkSession, data_dir: str, *passthrough_cols: str
) -> DataFrame:
    """Load the bounding boxes of the valid ``watch_regions``."""
    return bounding_boxes(
        read_table(spark, data_dir, "watch_regions"), *passthrough_cols
    )
