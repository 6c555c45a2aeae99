"""Tests that the SQL overflight search matches the DataFrame search."""

import re
from math import inf, nan

from skypass.columns import HIT_COLS
from skypass.plans.requests import run_requests
from skypass.plans.sql_functions import register_overflights
from skypass.plans.standard import WIDE_REGION
from tests.builders import at, catalog_text, corners, make_table_df
from tests.compare import assert_same_rows
from tests.odd_tables import UNUSUAL_ORBITS

GLOBE = corners(-90, 90, -180, 180)


def test_lateral_call_with_per_row_arguments_matches_dataframe_search(
    spark, tmp_path, capsys
):
    session = spark.newSession()
    pairs = list(UNUSUAL_ORBITS.values())
    searches = [
        (at(), 60, 0.125, [WIDE_REGION]),
        (at(), 60, 0.125, [WIDE_REGION]),
        (at(days=-2, microseconds=1), 7200, 5, [GLOBE, GLOBE]),
        (at(hours=11), 0.7, 0.08, [corners(0, 20, -180, 0), corners(10, 30, -40, 40)]),
    ]
    no_hit_searches = [
        (None, 60, 1, [GLOBE]),
        *((at(), 60, 1, regions) for regions in (None, [], [GLOBE[:3], None])),
    ]
    no_hit_searches += [
        (at(), *grid, [GLOBE])
        for grid in ((0, 1), (-1, 1), (nan, 1), (None, 1), (60, 0), (60, inf))
    ]
    no_hit_searches += [
        (at(), 60, 1, [[*GLOBE[:3], corner]]) for corner in ((nan, 0), (0, None), None)
    ]
    rows = [
        (k, "f", *search, None, 1)
        for k, search in enumerate(searches + no_hit_searches)
    ]
    requests = make_table_df(session, "run_requests", rows)
    # The last three pairs are deliberately malformed.
    malformed = [(None, pairs[0][1]), pairs[0][::-1], ("1 short", "2 short")]
    lines = session.createDataFrame(
        [(k, *pair) for k, pair in enumerate(pairs + malformed)], ["rec_no", "a", "b"]
    )

    register_overflights(session, "passes_over")
    query = """SELECT request_id, rec_no, hit.*
        FROM (SELECT * FROM {requests} JOIN {lines}),
            LATERAL passes_over(a, b, start_ts, step_seconds, span_days, regions) AS hit"""
    actual = session.sql(query, requests=requests, lines=lines)
    files = make_table_df(session, "catalog_files", [("f", at(), catalog_text(pairs))])
    expected = run_requests(
        requests.where(f"request_id < {len(searches)}"), files, str(tmp_path)
    )
    expected = expected.select("request_id", "rec_no", *HIT_COLS).toArrow()
    assert_same_rows(actual.toArrow(), expected)
    assert (
        len(expected["request_id"].unique()) == len(searches)
        and 16 in expected["rec_no"].to_pylist()
    )
    actual.explain()
    assert not re.search("Python|Pandas|InArrow", capsys.readouterr().out)
