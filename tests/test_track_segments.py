"""Tests that the partitions used for ground track segmentation are small enough to sort in memory."""

from skypass.plans import maps
from tests.builders import at, catalog_text, element_lines, write_tables
from tests.spies import record_calls


def test_segmentation_uses_smaller_partitions_than_propagation(
    spark, tmp_path, monkeypatch
):
    n_records = 4 * spark.sparkContext.defaultParallelism
    text = catalog_text([element_lines(raan=7 * k) for k in range(n_records)])
    monkeypatch.setattr("skypass.operators.partitioning._ROWS_PER_TASK", 8 * 1440)
    segment_calls = record_calls(monkeypatch, maps, "segments")
    segments = maps.ground_track_segments(
        spark, write_tables(tmp_path, catalog_files=[("a.txt", at(), text)])
    )

    assert sum(row.n_points for row in segments.collect()) == n_records * 1440
    [((track,), _)] = segment_calls
    assert track.rdd.getNumPartitions() == n_records
