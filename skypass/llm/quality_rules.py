"""Quality filtering on simple text statistics: two fixed rules, followed by a decision list learned from labels."""

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skypass.llm.corpus import map_texts, deduplicate_by_key
from skypass.llm.decision_list import DecisionList, learn_decision_list
from skypass.sources.scratch import materialize

COUNT_COLS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_distinct",
)

# Features for the learned rules. Ratios are listed first so they win ties, because they apply to texts of any length.
FEATURE_EXPRS = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeat_word_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "distinct_word_share": "n_distinct / greatest(n_words, 1)",
    "n_words": "n_words",
}

# Reject documents that are too short to train on or have more than 20% of their words in repeated n-grams.
_BASE_REJECT_CONDITION = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

_REPEAT_WINDOW_WORDS = 5
_SPACES, _SYMBOLS = list(b" \t\n\x0b\x0c\r"), list(b"#*$%&|<>")
_CAPITALS = slice(ord("A"), ord("Z") + 1)
_CONTINUATION_BYTES = slice(0x80, 0xC0)


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(
        zip(*(words[offset:] for offset in range(_REPEAT_WINDOW_WORDS)), strict=False)
    )
    if len(set(ngrams)) == len(ngrams):
        return 0
    is_repeated = np.fromiter(map(Counter(ngrams).get, ngrams), np.int64) > 1
    return np.count_nonzero(np.convolve(is_repeated, np.ones(_REPEAT_WINDOW_WORDS)))


def _compute_text_counts(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return (
        len(words),
        len(text) - byte_counts[_SPACES].sum() - byte_counts[_CONTINUATION_BYTES].sum(),
        byte_counts[_SYMBOLS].sum(),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        len(lines),
        byte_counts[_CAPITALS].sum(),
        len(set(words)),
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the :data:`COUNT_COLS`, the :data:`FEATURE_EXPRS` and ``base_failed`` for each document.

    Words are split on ASCII whitespace. The counts are, in order: words, characters in words, the symbols ``#*$%&|<>``,
    non-blank lines that duplicate an earlier line, words covered by a 5-gram that occurs more than once, non-blank
    lines, the letters A-Z, and distinct words.

    All counts are 0 for a null or empty text, and texts are never truncated. Rows with a null id are dropped, duplicate
    ids count once, extra columns are ignored, and empty input produces empty output.
    """
    counts = map_texts(
        deduplicate_by_key(docs),
        _compute_text_counts,
        ", ".join(f"{name} bigint" for name in COUNT_COLS),
    )
    derived_exprs = {**FEATURE_EXPRS, "base_failed": _BASE_REJECT_CONDITION}
    return materialize(counts, "text-counts").withColumns(
        {name: F.expr(expr) for name, expr in derived_exprs.items()}
    )


def learn_quality_rules(
    statistics: DataFrame, labels: DataFrame, max_examples: int = 100_000
) -> DecisionList:
    """Learn rejection rules from at most ``max_examples`` labelled documents that pass the fixed rules.

    ``labels`` has ``doc_id`` and ``quality`` (0 for bad). Null labels are ignored; with several labels, the lowest is used.
    """
    targets = labels.groupBy("doc_id").agg((F.min("quality") == 0).alias("positive"))
    return learn_decision_list(
        statistics.where("NOT base_failed").join(targets, "doc_id"),
        [*FEATURE_EXPRS],
        max_examples,
    )


def apply_quality_rules(statistics: DataFrame, rules: DecisionList) -> DataFrame:
    """Add ``rejected_by`` (``base``, the first matching learned rule, or null) and the ``kept`` flag."""
    reason = F.when(F.col("base_failed"), "base").otherwise(rules.first_match())
    return statistics.withColumn("rejected_by", reason).withColumn(
        "kept", F.col("rejected_by").isNull()
    )
