"""Tests that ground track segments use less storage than their points would as raw doubles."""

from pathlib import Path
from urllib.parse import urlparse

from skypass.plans.maps import ground_track_segments
from tests.builders import at, catalog_text, element_lines, write_tables


def test_storage_per_point_is_smaller_than_three_doubles(spark, tmp_path):
    n_records = 32 * spark.sparkContext.defaultParallelism
    tles = [
        element_lines(inclination=20 + 60 * k / n_records, motion=13 + k / n_records)
        for k in range(n_records)
    ]
    segments = ground_track_segments(
        spark,
        write_tables(tmp_path, catalog_files=[("a.txt", at(), catalog_text(tles))]),
    )

    files = segments.inputFiles()
    n_points = spark.read.parquet(*files).selectExpr("sum(size(points))").first()[0]
    assert n_points == n_records * 1440
    assert (
        sum(Path(urlparse(file).path).stat().st_size for file in files) < 24 * n_points
    )
