"""Tests for running the SQL overflight search on a whole table without shuffling the hits."""

import re

from skypass.columns import HIT_COLS
from skypass.plans.requests import run_requests
from skypass.plans.sql_functions import register_overflights, sql_feed_overflights
from skypass.plans.standard import WIDE_REGION
from tests.builders import (
    at,
    catalog_text,
    corners,
    element_lines,
    element_set,
    make_table_df,
    write_tables,
)
from tests.compare import assert_same_rows


def test_table_call_uses_per_row_arguments(spark, tmp_path):
    session = spark.newSession()
    pairs = [element_lines(), element_lines(inclination=55, motion=2.0056)]
    searches = [
        (at(), 60, 0.125, [WIDE_REGION]),
        (at(hours=11), 7.5, 0.3, [corners(0, 40, -180, 0)] * 2),
    ]
    no_hit_searches = [
        (None, 60, 1, [WIDE_REGION]),
        (at(), 0, 1, [WIDE_REGION]),
        (at(), 60, 1, None),
    ]
    rows = [
        (k, "f", *search, None, 1)
        for k, search in enumerate(searches + no_hit_searches)
    ]
    requests = make_table_df(session, "run_requests", rows)
    # The last pair is deliberately malformed.
    tle_rows = [(k, *pair) for k, pair in enumerate([*pairs, (None, "2 short")])]
    call_args = requests.selectExpr(
        "request_id",
        "start_ts AS start",
        "step_seconds",
        "span_days AS days",
        "regions",
    )
    call_args.crossJoin(
        session.createDataFrame(tle_rows, ["rec_no", "line1", "line2"])
    ).createTempView("wanted")

    register_overflights(session, "passes_over")
    actual = session.sql(
        "EXECUTE IMMEDIATE passes_over USING 'wanted' AS calls"
    ).toArrow()
    files = make_table_df(session, "catalog_files", [("f", at(), catalog_text(pairs))])
    expected = run_requests(
        requests.where(f"request_id < {len(searches)}"), files, str(tmp_path)
    )
    assert_same_rows(
        actual, expected.select("request_id", "rec_no", *HIT_COLS).toArrow()
    )
    assert len(actual["request_id"].unique()) == len(searches) and len(
        actual["rec_no"].unique()
    ) == len(pairs)


def test_feed_hits_are_not_shuffled_or_sorted(spark, tmp_path, capsys):
    data_dir = write_tables(tmp_path, element_sets=[element_set(1, 1, element_lines())])
    hits = sql_feed_overflights(spark.newSession(), data_dir)
    hits.explain()
    plan = capsys.readouterr().out
    assert hits.columns == ["set_id", "object_id", *HIT_COLS]
    assert not re.search("Join|Sort|Python", plan) and plan.index(
        "Generate"
    ) < plan.index("Exchange")
