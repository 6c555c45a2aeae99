"""Tests that listing a watched folder uses only a few tasks, regardless of the number of files."""

from skypass.operators.regions import bounding_boxes, create_region_table
from skypass.operators.timegrid import TimeGrid
from skypass.streaming.catalog import watch_catalog_folder
from skypass.streaming.job import StreamJob
from tests.builders import at, catalog_text, corners, element_lines, write_texts
from tests.spies import record_calls


def test_no_micro_batch_stage_runs_one_task_per_file(spark, tmp_path, monkeypatch):
    n_files = 40 + 4 * spark.sparkContext.defaultParallelism
    tracker = spark.sparkContext.statusTracker()
    input_dir = write_texts(
        tmp_path / "in",
        {f"{k}.txt": catalog_text([element_lines()]) for k in range(n_files)},
    )
    global_bbox = bounding_boxes(
        create_region_table(spark, [corners(-90, 90, -180, 180)])
    )
    grid = TimeGrid.of(at(), 3600, 0.125)
    start_calls = record_calls(monkeypatch, StreamJob, "_start")
    job = watch_catalog_folder(
        spark, input_dir, grid, global_bbox, str(tmp_path / "out"), deep_space=False
    )
    job.catch_up()

    [(_, (query, _))] = start_calls
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId))
    stages = [
        tracker.getStageInfo(stage_id)
        for info in job_infos
        for stage_id in info.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) < n_files / 2
    assert job.result().count() == n_files * grid.n_ticks
