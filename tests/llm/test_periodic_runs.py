"""Tests for longest common extension queries and periodic runs against brute-force word comparison."""

import random
import re
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skypass.llm import periodic_runs as module
from skypass.llm.corpus import WORD_PATTERN
from skypass.llm.periodic_runs import collapse_runs, find_runs, find_periodic_runs
from skypass.llm.recompression import BACKWARDS, FORWARDS, Grammar
from tests.llm.corpora import (
    TextGenerator,
    collect_by_doc_id,
    make_documents_df,
    with_ignored_rows,
)

REPEATED_UNITS = st.tuples(
    st.lists(st.integers(0, 2), min_size=1, max_size=6), st.integers(1, 7)
)
SEQUENCES = st.lists(REPEATED_UNITS, max_size=6).map(
    lambda repeats: [item for unit, n in repeats for item in unit * n]
)


def reference_runs(words, min_length=6, min_repeats=4):
    """Return ``(start, length, period)`` for each run by trying every period at every position."""
    runs = []
    for period in range(1, len(words) // min_repeats + 1):
        for is_match, positions in groupby(
            range(len(words) - period), lambda k: words[k] == words[k + period]
        ):
            start, *rest = positions
            length = 1 + len(rest) + period
            if is_match and length >= max(min_length, min_repeats * period):
                segment = words[start : start + length]
                if not any(
                    segment[shorter_period:] == segment[:-shorter_period]
                    for shorter_period in range(1, period)
                ):
                    runs.append((start, length, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def reference_collapse_runs(words, runs):
    dropped = {
        k
        for start, length, period in runs
        for k in range(start + period, start + length)
    }
    return " ".join(word for k, word in enumerate(words) if k not in dropped)


def fibonacci_word(n):
    previous, current = [0], [0, 1]
    while len(current) < n:
        previous, current = current, current + previous
    return current


@settings(max_examples=150, deadline=None)
@given(SEQUENCES | st.just(fibonacci_word(80)), st.sampled_from([FORWARDS, BACKWARDS]))
def test_extensions_match_brute_force_for_all_position_pairs(items, direction):
    sequence = [3, *items, 4]

    def reference_extension(first, second):
        n = 0
        while sequence[first + direction * n] == sequence[second + direction * n]:
            n += 1
        return n

    first, second = np.nonzero(~np.eye(len(sequence), dtype=bool))
    assert Grammar(np.array(sequence)).extensions(
        first, second, direction
    ).tolist() == list(map(reference_extension, first, second))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(SEQUENCES | st.just(fibonacci_word(80)), min_size=1, max_size=4),
    st.integers(1, 9),
    st.integers(2, 4),
)
def test_runs_in_concatenated_texts_match_brute_force(texts, min_length, min_repeats):
    codes = np.array(sum(texts, []), np.int32)
    offsets = np.cumsum([0, *map(len, texts)])
    expected = [
        [k, *run]
        for k, text in enumerate(texts)
        for run in reference_runs(text, min_length, min_repeats)
    ]
    assert find_runs(codes, offsets, min_length, min_repeats).tolist() == expected


def test_finds_nested_and_overlapping_runs(spark, monkeypatch):
    monkeypatch.setattr(module, "_POINTS_AT_ONCE", 100)
    rng = random.Random(2)
    generator = TextGenerator(lang="bb")

    def make_nested_run(depth):
        parts = (
            (
                make_nested_run(depth - 1)
                if depth and rng.random() < 0.5
                else generator.words(rng.randrange(4))
            )
            for _ in "ab"
        )
        unit = sum(parts, [])
        return (unit * 7)[: rng.randrange(7 * len(unit) + 1)]

    separators = [" ", "\n", " \t", "\x0b\x0c\r", "\N{NO-BREAK SPACE}"]
    texts = [
        rng.choice(separators).join(
            [*generator.words(5), *make_nested_run(2), *make_nested_run(1), ""]
        )
        for _ in range(80)
    ]
    expected = {}
    for doc_id, words in enumerate(re.findall(WORD_PATTERN, text) for text in texts):
        expected[doc_id] = (
            len(words),
            (runs := reference_runs(words)),
            reference_collapse_runs(words, runs),
        )
    assert sum(len(runs) > 1 for _, runs, _ in expected.values()) > 20
    assert (
        collect_by_doc_id(
            find_periodic_runs(make_documents_df(spark, texts)),
            "n_words",
            "runs",
            "collapsed",
        )
        == expected
    )


def test_handles_edge_case_rows_and_very_long_texts(unfriendly_session):
    long_unit = " ".join(f"w{k}" for k in range(50_000))
    texts = [
        None,
        "",
        " \n",
        "a " * 300_000,
        f"x {f'{long_unit} ' * 4}y",
        "a a  a a a",
        "a A a A a A a A",
    ]
    docs = with_ignored_rows(make_documents_df(unfriendly_session, texts))
    runs = [[], [], [], [(0, 300_000, 1)], [(1, 200_000, 50_000)], [], [(0, 8, 2)]]
    assert collect_by_doc_id(find_periodic_runs(docs), "runs") == dict(enumerate(runs))
    collapsed = collapse_runs(docs)
    assert collapsed.columns == docs.columns
    assert collect_by_doc_id(collapsed, "text") == dict(
        enumerate([*texts[:3], "a", f"x {long_unit} y", texts[5], "a A"])
    )


def test_handles_empty_input_and_rejects_invalid_min_repeats(spark):
    assert find_periodic_runs(make_documents_df(spark, [])).isEmpty()
    assert find_periodic_runs(make_documents_df(spark, [None])).collect() == [
        (0, 0, [], "")
    ]
    with pytest.raises(ValueError, match="two periods"):
        find_periodic_runs(make_documents_df(spark, []), min_repeats=1)
