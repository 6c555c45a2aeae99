"""Tests for line deduplication against hand-computed results and the reference SQL."""

import random
from hashlib import sha256
from itertools import compress

import pytest

from skypass.llm.lines import drop_duplicate_lines, build_line_keep_bitmaps
from skypass.llm.queries import line_dedup
from skypass.session import session_settings
from tests.llm.corpora import (
    TextGenerator,
    assert_matches_sql,
    collect_by_doc_id,
    document_rows,
    make_documents_df,
    with_ignored_rows,
    write_corpus,
)

TEXTS = [
    "a shared line\nshort one\na shared line\nÉÉÉÉÉÉÉÉÉÉ\nééééééééé",
    "short one\n \tA Shared LINE\r\nan own line\nan own line\néééééééééé\nééééééééé\nÉÉÉÉÉÉÉÉÉÉ\na shared line",
    "a shared line",
    None,
    "",
]


def test_bitmaps_run_length_encode_kept_and_dropped_lines(spark):
    bitmaps = build_line_keep_bitmaps(
        with_ignored_rows(make_documents_df(spark, TEXTS))
    )
    assert collect_by_doc_id(bitmaps, "n_lines", "n_dropped", "keep_runs") == {
        0: (5, 0, [5]),
        1: (8, 3, [1, 1, 4, 2, 0]),
        2: (1, 1, [0, 1, 0]),
        3: (1, 0, [1]),
        4: (1, 0, [1]),
    }


def test_drops_duplicate_lines_and_preserves_columns(unfriendly_session):
    docs = with_ignored_rows(make_documents_df(unfriendly_session, TEXTS))
    deduped = drop_duplicate_lines(docs)
    expected = [
        TEXTS[0],
        "short one\nan own line\nan own line\néééééééééé\nééééééééé",
        "",
        None,
        "",
    ]
    assert deduped.columns == docs.columns
    assert collect_by_doc_id(deduped, "text", "n_chars") == {
        k: (t, None if t is None else len(t)) for k, t in enumerate(expected)
    }


@pytest.mark.parametrize(("n_ranges", "batch_rows"), [(1, 1), (23, 7)])
def test_deduplicates_lines_across_partitions_and_batches(
    spark, tmp_path, n_ranges, batch_rows
):
    generator, rng = TextGenerator(), random.Random(2)
    line_pool = ["The footer that every page has."] * 60 + [
        generator.sentence() for _ in range(120)
    ]
    texts = [
        "\n".join(rng.choices(line_pool, k=rng.randrange(1, 9))) for _ in range(150)
    ] + TEXTS
    corpus_dir = write_corpus(
        tmp_path, documents=rng.sample(document_rows(texts), len(texts))
    )
    settings = {
        "spark.sql.shuffle.partitions": n_ranges,
        "spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows,
    }
    with session_settings(spark, settings):
        assert_matches_sql(line_dedup(spark, corpus_dir), corpus_dir, "line_dedup")


def test_long_duplicate_document_is_encoded_as_one_run(spark):
    long_text = "\n".join(f"line number {k}" for k in range(50_000))
    assert collect_by_doc_id(
        build_line_keep_bitmaps(make_documents_df(spark, [long_text, long_text])),
        "keep_runs",
    ) == {0: [50_000], 1: [0, 50_000, 0]}


def test_sample_documents_match_sql(spark, sample_dir):
    assert_matches_sql(line_dedup(spark, sample_dir), sample_dir, "line_dedup")


def test_empty_input_returns_no_rows(spark):
    assert drop_duplicate_lines(make_documents_df(spark, [])).isEmpty()


def test_sample_documents_match_sequential_dedup_in_id_order(spark, sample_dir):
    first_doc_ids, expected = {}, {}
    for doc_id, text in sorted(
        collect_by_doc_id(
            spark.read.parquet(f"{sample_dir}/documents.parquet"), "text"
        ).items()
    ):
        lines = (text or "").encode().split(b"\n")
        keys = (line.strip().lower().decode() for line in lines)
        keep_mask = [
            len(key) < 10 or first_doc_ids.setdefault(key, doc_id) == doc_id
            for key in keys
        ]
        expected[doc_id] = (
            len(lines),
            keep_mask.count(False),
            sha256(b"\n".join(compress(lines, keep_mask))).hexdigest(),
        )
    assert (
        collect_by_doc_id(
            line_dedup(spark, sample_dir), "n_lines", "n_dropped", "kept_sha256"
        )
        == expected
    )
