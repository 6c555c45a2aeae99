"""End-to-end search tests, from text files to stored tables, through the entry points and the CLI."""

import json

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from skypass.cli import main
from skypass.plans import standard
from tests.builders import (
    at,
    catalog_text,
    corners,
    element_lines,
    write_tables,
    write_texts,
)
from tests.compare import run_sql
from tests.odd_tables import UNUSUAL_ORBITS

TEXTS = {
    # The second record of the first file is deliberately malformed.
    "a.txt": catalog_text(
        [element_lines(1), ("1 broken", "2 broken"), element_lines(1)], "\r\n"
    ),
    "b.txt": catalog_text(
        UNUSUAL_ORBITS[name]
        for name in ("polar", "underground", "geostationary", "half-day")
    ),
}
REGIONS = [
    corners(-60, 70, -180, 60),
    corners(-60, 70, -180, 60),
    corners(-5, 5, -180, 180),
    [(0, 0)],
]
THREE_HOURS = {"start": standard.START, "step_seconds": 60, "days": 0.125}
LENIENT_OPTIONS = {"strict": False, "deep_space": False}


@pytest.fixture
def folder(tmp_path):
    return write_texts(tmp_path / "text", TEXTS)


@pytest.fixture(scope="module")
def expected_hits(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("search"),
        catalog_files=[(name, at(), text) for name, text in TEXTS.items()],
        watch_regions=[(k, None, region) for k, region in enumerate(REGIONS)],
    )
    query = """WITH grid(step_s, n_ticks) AS (VALUES (60, 180)), $catalog_on_grid, $boxes
        SELECT source, rec_no, sat_id, $hit FROM located WHERE $in_any_box"""
    return run_sql(data_dir, query)


def hits_per_record(hits):
    return hits.to_pandas().groupby(["source", "rec_no"]).size().to_dict()


def test_cli_archive_and_follow_report_same_hit_count(spark, tmp_path, capsys):
    input_dir = write_texts(
        tmp_path / "text", {"one.txt": catalog_text([element_lines()])}
    )
    northern_hemisphere = str([corners(0, 90, -180, 180)])
    summaries = []
    search_args = [
        input_dir,
        "--regions",
        northern_hemisphere,
        "--start",
        "2024-01-01",
        "--step",
        "30",
        "--days",
        "1",
    ]
    for command in ("archive", "follow", "follow"):
        main([command, *search_args, "--output", str(tmp_path / command)])
        summaries.append(json.loads(capsys.readouterr().out))
    assert (
        1300
        < summaries[0]["hits"]
        == summaries[1]["hits"]
        == summaries[2]["hits"]
        < 1600
    )
