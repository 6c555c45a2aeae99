"""Tests for passage deduplication on corpora with injected duplicate passages."""

import re
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from skypass.llm import passages
from skypass.llm.corpus import WORD_PATTERN
from skypass.llm.passages import drop_repeated_passages, find_repeated_passages
from skypass.llm.queries import passage_dedup
from tests.llm.corpora import (
    TextGenerator,
    collect_by_doc_id,
    document_rows,
    make_documents_df,
    with_ignored_rows,
    write_corpus,
)


def find_repeated_span(text, seen):
    """Return the span covering the text's 50-word windows already in ``seen``, and add all its windows to ``seen``."""
    words = list(re.finditer(r"\S+", text))
    windows = [
        tuple(word[0].casefold() for word in words[k : k + 50])
        for k in range(len(words) - 49)
    ]
    repeats = [k for k, window in enumerate(windows) if window in seen]
    seen.update(windows)
    return (
        (words[repeats[0]].start(), words[repeats[-1] + 49].end()) if repeats else None
    )


def reference_passages(texts, min_words, window_words):
    """Return ``(doc_id, start, end, n_words)`` per repeated passage, tracking every line and window in a set."""
    seen_lines = set()
    seen_windows = set()
    spans = set()
    for doc_id, text in sorted(texts.items()):
        words = list(re.finditer(WORD_PATTERN, text))
        keys, drop_mask = tuple(word[0].casefold() for word in words), []
        for line in text.split("\n"):
            key = keys[
                len(drop_mask) : len(drop_mask) + len(re.findall(WORD_PATTERN, line))
            ]
            drop_mask += [key in seen_lines and len(key) >= min_words] * len(key)
            seen_lines.add(key)
        for k in range(len(keys) - window_words + 1):
            if (window := hash(keys[k : k + window_words])) in seen_windows:
                drop_mask[k : k + window_words] = [True] * window_words
            seen_windows.add(window)
        for run in (
            list(run)
            for is_dropped, run in groupby(range(len(words)), drop_mask.__getitem__)
            if is_dropped
        ):
            spans.add((doc_id, words[run[0]].start(), words[run[-1]].end(), len(run)))
    return spans


def test_sample_documents_match_reference(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    expected = reference_passages(collect_by_doc_id(docs, "text"), 25, 50)
    assert (
        len(expected) > 100 and set(find_repeated_passages(docs).collect()) == expected
    )


def test_small_vocabulary_texts_match_reference(spark):
    choices = TextGenerator().random.choices
    texts = [
        "".join(choices(["a ", "A\t", "ß ", "SS ", "😀 ", "b\n"], k=length))
        for length in range(150)
    ]
    actual = find_repeated_passages(
        make_documents_df(spark, texts), min_words=4, window_words=7
    ).collect()
    assert set(actual) == reference_passages(dict(enumerate(texts)), 4, 7)


def test_finds_repeats_regardless_of_punctuation_and_lines_shorter_than_a_window(spark):
    def make_words(prefix, n):
        return " ".join(f"{prefix}{k}" for k in range(n))

    repeats = (
        f"One whole sentence here. Then {make_words('a', 10)} Paris {make_words('b', 60)}",
        make_words("c", 200),
        make_words("d", 45),
    )
    pairs = list(
        zip(
            ("{} {own} end.", "{own} {} {own}", "{own}\n{}\n{own} end"),
            repeats,
            strict=True,
        )
    )
    texts = [
        template.format(text, own=filler)
        for filler in ("Rome", "other")
        for template, text in pairs
    ]
    assert collect_by_doc_id(
        find_repeated_passages(make_documents_df(spark, texts)), "n_words"
    ) == {3: 76, 4: 200, 5: 45}


def test_keeps_only_first_occurrence_of_passage_inserted_at_any_offset(
    unfriendly_session, tmp_path, monkeypatch
):
    monkeypatch.setattr(passages, "_OCCURRENCES_PER_TILE", 5)
    generator = TextGenerator(lang="bb")
    passage = f"{generator.prose(2)}\n{generator.prose(3)}"
    too_short = f"{generator.prose(4)} {generator.sentence(9)}"
    texts, expected, seen = [], {}, set()
    for doc_id in range(60):
        base_words = generator.prose(12).split(" ")
        inserted = (passage, too_short, "")[doc_id % 3]
        insert_at = generator.random.randrange(len(base_words) + 1)
        before = " ".join([*base_words[:insert_at], ""])
        after = " ".join(["", *base_words[insert_at:]])
        texts.append(before + inserted + after)
        # If two documents happen to share a word next to the inserted text, the repeated span extends over it.
        span = find_repeated_span(texts[-1], seen)
        if inserted == passage and doc_id > 0:
            assert span[0] <= len(before) and span[1] >= len(before + inserted)
        expected[doc_id] = (
            ([span], texts[-1][: span[0]] + texts[-1][span[1] :])
            if span
            else ([], texts[-1])
        )
    result = passage_dedup(
        unfriendly_session, write_corpus(tmp_path, documents=document_rows(texts))
    )
    assert collect_by_doc_id(result, "removed", "text") == expected


def test_finds_exact_boundaries_of_excerpts_that_meet_minimum_length(
    unfriendly_session, monkeypatch
):
    monkeypatch.setattr(passages, "_OCCURRENCES_PER_TILE", 5)
    original = TextGenerator(lang="bb").prose(9).split(" ")
    texts, expected = [" ".join(original)], {}
    for start in range(12):
        for n_words in (49, 50, 57):
            before = f"Vor{len(texts)} "
            excerpt = " ".join(original[start : start + n_words])
            if n_words >= 50:
                expected[len(texts)] = len(before), len(before + excerpt), n_words
            texts.append(f"{before}{excerpt} nach{len(texts)}.")
    result = find_repeated_passages(make_documents_df(unfriendly_session, texts))
    assert collect_by_doc_id(result, "start", "end", "n_words") == expected


@pytest.mark.parametrize("backwards", [False, True])
def test_finds_passage_whose_only_full_sentence_first_occurs_elsewhere(
    spark, backwards
):
    left, right = ([f"{prefix}{k}" for k in range(40)] for prefix in ("left", "right"))

    def make_excerpt(n_left, n_right):
        return f"{' '.join(left[-n_left:])}. Yes. {' '.join(right[:n_right])}"

    # The third and fourth texts share 49 words with the full passage that follows them, one below the threshold.
    sizes = [(8, 8), (40, 8), (8, 40), (40, 40), (30, 34), (9, 40), (40, 9), (24, 24)]
    texts = [
        "Is it so? Yes. It is.",
        *(f"own{k} {make_excerpt(*size)} end{k}" for k, size in enumerate(sizes)),
    ]
    ids = range(len(texts))[:: -1 if backwards else 1]
    expected = {
        ids[k + 1]: (5, 5 + len(make_excerpt(*sizes[k])), sum(sizes[k]) + 1)
        for k in (4, 5, 6)
    }
    docs = make_documents_df(spark, [texts[k] for k in ids])
    result = find_repeated_passages(docs, rank=-F.col("doc_id") if backwards else None)
    assert collect_by_doc_id(result, "start", "end", "n_words") == expected


def test_near_duplicate_keeps_only_edited_text(spark):
    generator = TextGenerator()
    head = generator.prose(5)
    tail = generator.prose(5)
    middles = "It was very very old.", "It was not very old.", "It was very old."
    deduped = drop_repeated_passages(
        make_documents_df(spark, [f"{head} {middle} {tail}" for middle in middles])
    )
    assert collect_by_doc_id(deduped, "text") == {
        0: f"{head} {middles[0]} {tail}",
        1: " not ",
        2: "",
    }


@pytest.mark.parametrize(("unit", "between"), [("line", "\n"), ("paragraph", "\n \n")])
def test_lines_and_paragraphs_match_sequential_dedup_in_rank_order(
    spark, unit, between
):
    generator = TextGenerator()
    unit_pool = [
        generator.prose(2, "\n" if unit == "paragraph" else " ") for _ in range(60)
    ]
    unit_pool += [text.upper().replace(" ", " \t") for text in unit_pool[:20]]
    units = [generator.random.choices(unit_pool, k=4) for _ in range(30)]

    seen, expected = set(), set()
    for doc_id in sorted(range(30), key=lambda k: (k % 3 == 0, k % 3, k)):
        start, run = 0, None
        for text in units[doc_id]:
            if (key := tuple(text.lower().split())) in seen:
                expected.discard(run)
                expected.add(
                    run := (doc_id, run[1] if run else start, start + len(text))
                )
            else:
                run = None
            seen.add(key)
            start += len(text + between)

    docs = make_documents_df(spark, [between.join(texts) for texts in units])
    result = find_repeated_passages(
        docs, unit, min_words=1, rank=F.expr("nullif(doc_id % 3, 0)"), window_words=None
    )
    assert set(result.select("doc_id", "start", "end").collect()) == expected


def test_handles_edge_case_rows_long_texts_and_repeats_within_a_document(spark):
    long_text = TextGenerator(1).prose(20_000)
    passage = TextGenerator(2).prose(5)
    docs = with_ignored_rows(
        make_documents_df(
            spark,
            [
                None,
                "",
                " \n",
                long_text,
                long_text,
                f"{passage} {passage}",
                "." * 100_000,
            ],
        )
    )
    deduped = drop_repeated_passages(docs)
    assert deduped.columns == docs.columns
    assert collect_by_doc_id(deduped, "text") == dict(
        enumerate([None, "", " \n", long_text, "", f"{passage} ", "." * 100_000])
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert passage_dedup(spark, write_corpus(tmp_path)).isEmpty()
