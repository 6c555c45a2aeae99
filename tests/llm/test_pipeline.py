"""Tests for the corpus pipeline, running each stage on the output of the previous one."""

import pytest

import corpus_pipeline
from skypass.llm.pieces import decode_pieces, load_default_piece_model
from skypass.sources.scratch import materialize
from tests.llm.corpora import (
    TextGenerator,
    collect_by_doc_id,
    make_corpus_df,
    with_ignored_rows,
    write_corpus,
)

FOOTER = "Ka lo mi ne su ta."


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    generator = TextGenerator()
    clean_texts = [generator.prose(6, "\n") for _ in range(90)]
    long_text = generator.prose(15_000)
    texts = {
        k: f"{text}\n{FOOTER}" if k % 3 == 0 else text
        for k, text in enumerate(clean_texts)
    }
    # Document 100 is deliberately corrupted, 104 is a single-line near duplicate, and 105 and 106 are exact duplicates.
    texts |= {
        100: "### ".join(generator.words(90)),
        101: None,
        102: "",
        103: long_text,
        104: f"{long_text} Ka.",
        105: clean_texts[1],
    }
    texts |= {106: clean_texts[2]}
    rows = [
        (k, text, None if k == 5 else "aa", ("a", "b", None)[k % 3], None)
        for k, text in texts.items()
    ]
    data_dir = write_corpus(
        tmp_path_factory.mktemp("corpus"), labels=[(k, 1, 0) for k in range(0, 90, 2)]
    )
    stage_dfs = [with_ignored_rows(make_corpus_df(spark, rows))]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir), name))
    return stage_dfs


def test_all_stages_except_last_preserve_schema(stages):
    assert all(df.dtypes == stages[0].dtypes for df in stages[:-1])


def test_removes_low_quality_docs_then_duplicate_lines_then_near_duplicates(stages):
    filtered, line_deduped, near_deduped = (
        collect_by_doc_id(df, "text") for df in stages[1:4]
    )
    assert filtered.keys() == line_deduped.keys() == {*range(90), 103, 104, 105, 106}
    assert [k for k, text in line_deduped.items() if text.endswith(f"\n{FOOTER}")] == [
        0
    ]
    assert (
        line_deduped[1] == filtered[1] and line_deduped[105] == line_deduped[106] == ""
    )
    assert near_deduped.keys() == line_deduped.keys() - {104, 106}


def test_encodes_every_upsampled_row_of_source_mix(stages):
    mixed_rows = sorted(stages[4].select("doc_id", "text").collect())
    upsampled_ids = [k for k in range(90) if k % 3 != 1 for _ in range(3)]
    assert [row.doc_id for row in mixed_rows if row.doc_id % 3 != 1] == upsampled_ids
    assert (
        sorted(decode_pieces(stages[5], load_default_piece_model()).collect())
        == mixed_rows
    )


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("line_dedup", [0, 1, 2]),
        ("simhash_near_dedup", [0, 2]),
        ("source_mix", [2]),
        ("piece_encoding", [0, 0, 1, 1, 2, 2, None, None, None]),
    ],
)
def test_downstream_stage_handles_edge_case_rows_in_isolation(spark, name, ids):
    docs_df = with_ignored_rows(
        make_corpus_df(spark, [(0, None), (1, ""), (2, TextGenerator().prose(10_000))])
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, None)
    assert sorted((row.doc_id for row in result_df.collect()), key=str) == ids


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
