"""Tests comparing text statistics with the reference SQL and evaluating learned rules on held-out rows."""

from collections import Counter

from pyspark.sql import functions as F

from skypass.llm.decision_list import Condition, DecisionList, learn_decision_list
from skypass.llm.quality_rules import (
    COUNT_COLS,
    apply_quality_rules,
    learn_quality_rules,
    text_statistics,
)
from skypass.llm.queries import rule_quality
from tests.llm.corpora import (
    TextGenerator,
    assert_matches_sql,
    collect_by_doc_id,
    document_rows,
    make_documents_df,
    with_ignored_rows,
    write_corpus,
)


def pad_with_filler(text, n_words):
    return " ".join([text, *(f"w{k}" for k in range(n_words - len(text.split())))])


TEXTS = [
    None,
    "",
    "é x <b> #1\n \n \né x <b> #1\né x <b> #1 ",
    "a a a a a a b",
    pad_with_filler("", 10),
    pad_with_filler("a b c d e - a b c d e", 50),
    pad_with_filler("a b c d e - a b c d e", 49),
]


def test_counts_and_base_rules_at_thresholds(spark):
    stats_df = text_statistics(with_ignored_rows(make_documents_df(spark, TEXTS)))
    assert collect_by_doc_id(stats_df, *COUNT_COLS[:5], "base_failed") == {
        0: (0, 0, 0, 0, 0, True),
        1: (0, 0, 0, 0, 0, True),
        2: (9, 24, 9, 1, 9, True),
        3: (7, 7, 0, 0, 6, True),
        4: (10, 20, 0, 0, 0, False),
        5: (50, 118, 0, 0, 10, False),
        6: (49, 115, 0, 0, 10, True),
    }


def reference_counts(text):
    words = text.encode().split()
    lines = [line for line in text.encode().split(b"\n") if line.split()]
    ngrams = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        k + offset
        for k, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len(b"".join(words).decode()),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_sample_statistics_match_reference_counts(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    expected = {
        doc_id: reference_counts(text or "")
        for doc_id, text in collect_by_doc_id(docs_df, "text").items()
    }
    assert collect_by_doc_id(text_statistics(docs_df), *COUNT_COLS[:5]) == expected


def test_statistics_match_reference_sql(spark, sample_dir, tmp_path):
    edge_case_dir = write_corpus(
        tmp_path,
        documents=document_rows([*TEXTS, TextGenerator().prose(20_000, "\n")]),
        labels=[(4, None)],
    )
    for data_dir in (sample_dir, edge_case_dir):
        assert_matches_sql(rule_quality(spark, data_dir), data_dir, "text_statistics")


def test_sequential_covering_recovers_conjunctions_from_sampled_noisy_labels(spark):
    df = spark.range(0, 20_000, 1, 2).selectExpr(
        "id AS doc_id", "rand(10) AS a", "rand(20) AS b", "rand(30) AS c"
    )
    df = df.selectExpr(
        "*",
        "a > 0.7 AND b < 0.4 OR c < 0.1 AS truth",
        "truth != (rand(40) < 0.05) AS positive",
    )
    rules = learn_decision_list(
        df.where("doc_id < 10000"), ["a", "b", "c"], max_examples=4000
    )
    misclassified_df = df.where("doc_id >= 10000").where(
        rules.first_match().isNotNull() != F.col("truth")
    )
    assert misclassified_df.count() < 150 and len(rules.rules) <= 8
    assert rules == learn_decision_list(
        df.where("doc_id < 10000").repartition(5), ["a", "b", "c"], max_examples=4000
    )


def test_first_matching_rule_is_reported_as_reason(spark):
    rules = DecisionList(
        ((Condition("a", ">", 1), Condition("b", "<", 1)), (Condition("a", ">", 0),))
    )
    df = spark.createDataFrame(
        [(0, 2, 0), (1, 2, 1), (2, 0, 0), (3, None, 0)], "doc_id int, a int, b int"
    )
    assert collect_by_doc_id(df, rules.first_match()) == {
        0: "a > 1 AND b < 1",
        1: "a > 0",
        2: None,
        3: None,
    }


def test_learns_no_rules_from_single_class_or_constant_features(spark):
    for label_expr in ("true", "false", "id % 2 = 0"):
        df = spark.range(50).selectExpr(
            "id AS doc_id", "1 AS a", f"{label_expr} AS positive"
        )
        assert learn_decision_list(df, ["a"]) == DecisionList(())


def test_learned_rules_generalize_to_held_out_sample_labels(spark, sample_dir):
    docs_df, labels_df = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    stats_df = text_statistics(docs_df)
    predictions_df = apply_quality_rules(
        stats_df, learn_quality_rules(stats_df, labels_df.where("doc_id % 2 = 0"))
    )
    assert predictions_df.where("base_failed AND kept").isEmpty()
    holdout_df = predictions_df.where("NOT base_failed").join(
        labels_df.where("doc_id % 2 = 1"), "doc_id"
    )
    keep_rate = dict(
        holdout_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rate[1] > 0.98 and keep_rate[0] < 0.15


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert rule_quality(spark, write_corpus(tmp_path)).isEmpty()
