"""Tests for persisted job output, in-place table updates and recovery from interrupted writes."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from skypass.columns import SUBPOINT_COLS
from skypass.operators.ephemeris import ground_track
from skypass.operators.timegrid import TimeGrid
from skypass.plans.feed import CatalogStore
from skypass.plans.maps import segments
from skypass.plans.requests import (
    read_request_hits,
    run_requests,
    compute_request_sizes,
)
from skypass.sources.folder import Folder
from skypass.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    new_scratch_path,
    temporary_tables,
)
from skypass.sources.tables import read_table
from skypass.sources.versioned import VersionedTable
from tests.builders import (
    at,
    catalog_text,
    corners,
    element_lines,
    element_set,
    make_record_orbits,
    make_table_df,
)
from tests.compare import assert_same_rows
from tests.odd_tables import UNUSUAL_ORBITS

THREE_DAYS = TimeGrid.of(at(), 1800, 3)


def ids(df, column="id"):
    return sorted(row[column] for row in df.collect())


def test_partitions_are_replaced_atomically_and_can_become_empty(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), part_column="part")
    assert not table.exists
    table.replace(
        spark.range(6).selectExpr("id", "id div 2 AS part"), [0, 1, 2], origin="first"
    )
    first_version = table.read()
    table.stage(spark.range(50, 60).selectExpr("id", "0L AS part"))
    assert table.notes == {"origin": "first"}
    table.replace(spark.range(9, 10).selectExpr("id", "1L AS part"), [1, 2])

    assert ids(table.read()) == [0, 1, 9]
    assert ids(first_version) == [0, 1, 2, 3, 4, 5]
    assert table.parts == {"0", "1", "2"}
    assert len(table.folders()) == 2 and len(table.superseded_folders()) == 3


def test_merge_writes_deltas_between_snapshots_and_replay_is_noop(spark, tmp_path):
    catalog = CatalogStore(spark, str(tmp_path))
    catalog.merge(
        make_table_df(
            spark,
            "element_sets",
            [element_set(k, k, element_lines()) for k in range(200)],
        )
    )
    first_version = catalog.read()
    for k in range(1, 6):
        # Each merge gets one new, one stale and one deliberately malformed element set.
        batch = [
            element_set(900 + k, k, element_lines()),
            element_set(-k, 6, element_lines()),
        ]
        element_sets = make_table_df(
            spark, "element_sets", [*batch, element_set(999, 7, ("x", "y"))]
        )
        CatalogStore(spark, str(tmp_path)).merge(element_sets)
    batch_dirs = [f"{tmp_path}/current/batch_no={k}" for k in range(6)]
    assert [spark.read.parquet(batch_dir).count() for batch_dir in batch_dirs] == [
        200,
        200,
        1,
        200,
        1,
        2,
    ]
    assert catalog.superseded_folders() == [*batch_dirs[:3], batch_dirs[4]]
    assert ids(catalog.read(), "set_id") == [0, *range(6, 200), *range(901, 906)]
    assert ids(first_version, "set_id") == [*range(200)]

    files_before_replay = set(tmp_path.rglob("*"))
    catalog.merge(element_sets)
    assert set(tmp_path.rglob("*")) == files_before_replay


def test_catalog_accepts_empty_first_batch(spark, tmp_path):
    catalog = CatalogStore(spark, str(tmp_path))
    element_sets = make_table_df(
        spark, "element_sets", [element_set(1, 10, element_lines())]
    )
    with pytest.raises(FileNotFoundError):
        catalog.read()
    catalog.merge(element_sets.limit(0))
    assert catalog.read().isEmpty()
    catalog.merge(element_sets)
    assert ids(catalog.read(), "set_id") == [1]


def test_merge_is_idempotent_and_recovers_from_interruption(
    spark, tmp_path, monkeypatch
):
    # Element set 3 is deliberately malformed.
    first = [
        element_set(1, 10, element_lines()),
        element_set(2, None, element_lines()),
        element_set(3, 10, ("x", "y")),
    ]
    second = [
        element_set(4, 10, element_lines(epoch=at(days=-1)), at(days=1)),
        element_set(5, 20, element_lines()),
    ]
    catalog = CatalogStore(spark, str(tmp_path))
    catalog.merge(make_table_df(spark, "element_sets", first * 2))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "rename", Mock(side_effect=InterruptedError))
        catalog.merge(make_table_df(spark, "element_sets", second))
    assert ids(catalog.read(), "set_id") == [1]

    for batch in (second, first):
        catalog.merge(make_table_df(spark, "element_sets", batch))
    assert ids(catalog.read(), "set_id") == [1, 5]
    quarantined = catalog.quarantined().select("set_id", "reason")
    assert sorted(quarantined.collect()) == [(2, "no_object"), (3, "too_short")]


def test_invalid_requests_are_quarantined_and_hits_are_readable_by_request(
    spark, odd_dir, tmp_path
):
    requests = read_table(spark, odd_dir, "run_requests")
    files = read_table(spark, odd_dir, "catalog_files")
    hits = run_requests(requests, files, str(tmp_path))
    invalid = (
        compute_request_sizes(requests, files)
        .where("status != 'ok'")
        .select("request_id", "status")
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "faulty")).select(*invalid.columns).toArrow(),
        invalid.toArrow(),
    )

    request_hits = read_request_hits(spark, str(tmp_path), -2).toArrow()
    assert request_hits.num_rows > 0
    assert_same_rows(request_hits, hits.where("request_id = -2").toArrow())


def test_requests_include_deep_space_orbits_and_stop_at_max_timestamp(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("skypass.plans.requests._SAMPLES_PER_BUCKET", 24)
    files = make_table_df(
        spark,
        "catalog_files",
        [("f", at(), catalog_text([UNUSUAL_ORBITS["geostationary"]]))],
    )
    grids = [*[(3600, 1)] * 5, (4e12, 1.5e8), (1e-6, 1e9)]
    rows = [
        (k, "f", at(), *grid, [corners(-90, 90, -180, 180)], None, 1)
        for k, grid in enumerate(grids)
    ]
    run_requests(make_table_df(spark, "run_requests", rows), files, str(tmp_path))
    assert [read_request_hits(spark, str(tmp_path), k).count() for k in range(7)] == [
        24
    ] * 5 + [1, 0]
    assert spark.read.parquet(str(tmp_path / "faulty")).select(
        "request_id", "status"
    ).collect() == [(6, "too_large")]
    assert (tmp_path / "hits" / "n_buckets=6").is_dir()


def test_segments_contain_each_subpoint_once_in_order(spark):
    track = ground_track(
        make_record_orbits(spark, [UNUSUAL_ORBITS["perigee underground"]]),
        TimeGrid.of(at(), 60, 1),
    )
    segment_points = (
        segments(track).orderBy("segment_no").toArrow()["points"].to_pylist()
    )
    assert len(segment_points) > 12
    assert (
        sum(segment_points, [])
        == track.select("ts", *SUBPOINT_COLS).orderBy("ts").toArrow().to_pylist()
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={CHECKPOINT_SETTING: "hdfs:///shared/"}
    )
    assert new_scratch_path(configured_session, "x").startswith("hdfs:///shared/x-")
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "x")


def test_only_temporary_tables_are_deleted_on_context_exit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "skypass.sources.scratch._shared_folder", lambda _: str(tmp_path)
    )
    with temporary_tables(spark) as materialize_temp:
        persisted = materialize(
            materialize_temp(spark.range(5), "numbers").where("id > 1"), "lasting"
        )
        assert len(list(tmp_path.iterdir())) == 2
    assert [table_dir.name.split("-")[0] for table_dir in tmp_path.iterdir()] == [
        "lasting"
    ] and persisted.count() == 3
