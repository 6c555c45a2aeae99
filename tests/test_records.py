"""Tests for reading, pairing, validating and decoding TLE catalog text. All malformed input is synthetic."""

import random
import re
from datetime import UTC, datetime
from itertools import zip_longest

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skypass.functions import tle
from skypass.operators.records import (
    decode_records,
    extract_file_records,
    limit_records,
    records_from_pairs,
    validate_records,
)
from tests.builders import at, element_lines, overwrite_at, with_checksum, make_table_df
from tests.compare import assert_same_rows, run_sql

FIRST, SECOND = element_lines(25544)
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"

EDGE_CASE_TEXTS = {
    "long.txt": "".join(f"line {n} {'x' * (n % 50)}\r\n" for n in range(3001))
    + " \r\n" * 2000,
    "no final newline.txt": "a\n\nb  ",
    "return+at+end.txt": "a\rb\n\r",
    "marked.txt": f"{BOM}a\nb\r\r\n",
    "only mark.txt": BOM,
    "blank.txt": "\n  \n",
    "empty.txt": "",
}


def reference_lines(text):
    lines = re.split("\r?\n", text)
    while lines and not lines[-1].strip(" "):
        lines.pop()
    return lines


def reference_records(texts):
    files = ((name, reference_lines(text)) for name, text in texts.items())
    return {
        (name, k, *pair)
        for name, lines in files
        for k, pair in enumerate(zip_longest(lines[::2], lines[1::2]))
    }


def rows(df):
    collected = [tuple(row) for row in df.collect()]
    assert len(collected) == len(set(collected))
    return set(collected)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text("ab \r\n\t\N{LINE SEPARATOR}", max_size=12), min_size=30, max_size=60
    )
)
def test_line_pairing_matches_python_reference(spark, contents):
    texts = {f"file{k}": text for k, text in enumerate(contents)}
    files = make_table_df(
        spark, "catalog_files", [(name, at(), text) for name, text in texts.items()]
    )
    assert rows(extract_file_records(files)) == reference_records(texts)


def test_validation_reports_reject_reason_for_each_defect(spark):
    cases = [
        ((FIRST, SECOND), None, True),
        ((FIRST[:68], SECOND), None, False),
        ((FIRST, SECOND + " remark"), None, True),
        ((FIRST, None), "missing_line", None),
        (("", SECOND), "too_short", None),
        ((FIRST[:67] + "   ", SECOND), "too_short", None),
        ((SECOND, FIRST), "bad_line_number", None),
        ((overwrite_at(FIRST, 24, " "), SECOND), "bad_layout", None),
        ((overwrite_at(FIRST, 9, "\N{NO-BREAK SPACE}"), SECOND), "bad_layout", None),
        ((FIRST, overwrite_at(SECOND, 3, "9")), "id_mismatch", None),
        ((FIRST, overwrite_at(SECOND, 63, "d")), "bad_number", None),
        (
            (overwrite_at(FIRST, 3, "I"), overwrite_at(SECOND, 3, "I")),
            "bad_number",
            None,
        ),
    ]
    results = (
        validate_records(records_from_pairs(spark, [case[0] for case in cases]))
        .orderBy("rec_no")
        .collect()
    )
    assert [(row.reject_reason, row.checksum_ok) for row in results] == [
        case[1:] for case in cases
    ]


def test_validation_and_decoding_of_fuzzed_records_match_sql_reference(spark):
    rng, pairs = random.Random(3), []
    for _ in range(6000):
        pair = [FIRST, SECOND]
        for _ in range(rng.randint(1, 2)):
            target_line = rng.randrange(2)
            position = rng.randint(1, 69)
            replacement = "".join(
                rng.choices(
                    "   0159.+-AO\t\N{MINUS SIGN}\N{SATELLITE}", k=rng.randint(1, 2)
                )
            )
            for line_idx in range(2) if 3 <= position <= 7 else [target_line]:
                pair[line_idx] = overwrite_at(pair[line_idx], position, replacement)
        pairs.append(tuple(pair))
    records = records_from_pairs(spark, pairs)

    validation_cols = "rec_no, reject_reason, if(reject_reason IS NULL, checksum_ok, NULL) AS checksum_ok"
    expected = run_sql(
        None,
        f"WITH $decoded SELECT {validation_cols} FROM checked",
        pairs=records.toArrow(),
    )
    assert_same_rows(
        validate_records(records).select(*expected.column_names).toArrow(), expected
    )

    query = f"WITH $decoded SELECT rec_no, {', '.join(tle.FIELD_NAMES)} FROM orbits"
    expected = run_sql(None, query, pairs=records.toArrow())
    assert_same_rows(
        decode_records(records).select(*expected.column_names).toArrow(), expected
    )


def test_padding_and_plus_signs_do_not_change_values(spark):
    unpadded = (
        with_checksum(
            "1    53U          76 59.20960648 -.00000082  00000-0  10000-3 0    7"
        ),
        with_checksum(
            "2    53  47.1450   9.0000 0100000  20.0000   0.0000  2.50000000    8"
        ),
    )
    padded = (
        with_checksum(
            "1 00053U          76059.20960648 -.00000082 +00000+0 +01000-2 0 0007"
        ),
        with_checksum(
            "2 00053 047.1450 009.0000 0100000 020.0000 000.0000 0002.50000000008"
        ),
    )
    decoded = decode_records(records_from_pairs(spark, [unpadded, padded])).select(
        *tle.FIELD_NAMES
    )
    first, second = decoded.toArrow().to_pylist()
    assert first == second
    assert first["epoch"] == datetime(1976, 2, 28, 5, 1, 49, 999872, tzinfo=UTC)
    assert (
        first["sat_id"],
        first["intl_designator"],
        first["ndot"],
        first["bstar"],
    ) == (53, "", -8.2e-7, 1e-4)


def test_alpha5_satellite_numbers_skip_i_and_o(spark):
    pairs = [
        element_lines(sat_number) for sat_number in ("A0001", "J0000", "P0000", "Z9999")
    ]
    decoded = decode_records(records_from_pairs(spark, pairs))
    assert [row.sat_id for row in decoded.orderBy("rec_no").collect()] == [
        100001,
        180000,
        230000,
        339999,
    ]


def test_limit_records_orders_by_source_then_record_number(spark):
    valid = records_from_pairs(spark, [(FIRST, SECOND)] * 12, "b")
    invalid = records_from_pairs(spark, [("", "")], "a")
    records = valid.union(invalid)
    assert [row[:2] for row in limit_records(records, 3).collect()] == [
        ("a", 0),
        ("b", 0),
        ("b", 1),
    ]
