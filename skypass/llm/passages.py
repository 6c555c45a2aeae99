"""Deduplicate passages by hashing lines or paragraphs.

Units are normalised, hashed and grouped by digest across the corpus. The first occurrence of each digest in rank order
is kept and later ones are removed. Offsets always refer to the original text.

Duplicated text need not align with line boundaries, so sliding word windows are deduplicated in the same way. To limit
the cost, whole stretches of windows (:mod:`skypass.llm.passage_units`) are grouped first. Individual windows are hashed
only where two different stretches share an anchor, which happens at the boundaries of duplicated passages.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skypass.llm.corpus import (
    deduplicate_by_key,
    select_documents,
    text_or_empty,
    split_text_batches,
    join_decisions,
    replace_text,
)
from skypass.llm.passage_units import LINE_FEEDS_BY_UNIT, SPAN_SCHEMA, HashedWords
from skypass.operators.joins import salt_skewed_keys
from skypass.sources.scratch import Materialize, materialize, temporary_tables

_OCCURRENCES_PER_TILE = 2_000
_OCCURRENCE_ORDER_COLS = ("rank", "doc_id", "first")
_SPAN_BOUND_COLS = ("first", "until", "start", "end")


def _hash_spans(texts: DataFrame, unit: str, window_words: int | None) -> DataFrame:
    """Hash every unit and, if ``window_words`` is set, every stretch."""

    def hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in map(HashedWords, split_text_batches(batches)):
            yield words.units(unit)
            if window_words:
                yield words.stretches(window_words)

    return texts.mapInArrow(hash_spans, SPAN_SCHEMA)


def _hash_windows(
    texts: DataFrame, stretches: DataFrame, window_words: int, keep: Materialize
) -> DataFrame:
    """Hash every window of the given stretches, rereading only the texts that contain them."""

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_text_batches(batches):
            doc_indices = pc.list_parent_indices(chunk["stretches"]).to_numpy()
            yield HashedWords(chunk).windows(
                doc_indices, chunk["stretches"].flatten(), window_words
            )

    stretch_list = F.collect_list(F.struct("first", "until", "anchor")).alias(
        "stretches"
    )
    stretches_by_doc = keep(
        stretches.groupBy("doc_id").agg(stretch_list), "doubtful-stretches"
    )
    joined, decision_col = join_decisions(
        select_documents(texts, stretches_by_doc), stretches_by_doc
    )
    return joined.select("doc_id", "text", f"{decision_col}.stretches").mapInArrow(
        hash_windows, SPAN_SCHEMA
    )


def _find_duplicate_spans(
    spans: DataFrame, keep: Materialize
) -> tuple[DataFrame, DataFrame]:
    """Return the spans that duplicate an earlier span, and the first occurrence of each digest."""
    spans = spans.withColumn("is_unit", F.isnull("anchor"))
    earliest = F.min(F.struct(*_OCCURRENCE_ORDER_COLS, "until", "anchor")).alias(
        "earliest"
    )
    groups = keep(
        spans.groupBy("digest", "is_unit").agg(earliest, F.count("*").alias("count")),
        "digest-groups",
    )
    duplicate_groups = groups.where("count > 1")
    spans, first_occurrences, join_keys = salt_skewed_keys(
        spans,
        duplicate_groups.drop("count"),
        duplicate_groups.drop("earliest"),
        by=_OCCURRENCE_ORDER_COLS[1:],
        tile_rows=_OCCURRENCES_PER_TILE,
    )
    duplicates = spans.join(first_occurrences.hint("shuffle_hash"), join_keys).where(
        "doc_id != earliest.doc_id OR first != earliest.first"
    )
    return keep(
        duplicates.select("doc_id", *_SPAN_BOUND_COLS, "is_unit"), "later-occurrences"
    ), groups.select("earliest.*")


def _filter_by_shared_anchor(stretches: DataFrame, keep: Materialize) -> DataFrame:
    shared_anchors = keep(
        stretches.groupBy("anchor").count().where("count > 1"), "shared-anchors"
    )
    stretches, anchors, join_keys = salt_skewed_keys(
        stretches,
        shared_anchors.drop("count"),
        shared_anchors,
        by=_OCCURRENCE_ORDER_COLS[1:],
        tile_rows=_OCCURRENCES_PER_TILE,
    )
    return stretches.join(anchors.hint("shuffle_hash"), join_keys, "left_semi")


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent word spans within each document."""
    doc_window = Window.partitionBy("doc_id").orderBy("first", "until")
    prev_max_until = F.max("until").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = spans.withColumn("opens", F.col("first") > prev_max_until).withColumn(
        "run", F.count_if("opens").over(doc_window)
    )
    bounds = (
        agg_func(name).alias(name)
        for agg_func, name in zip((F.min, F.max) * 2, _SPAN_BOUND_COLS, strict=True)
    )
    return runs.groupBy("doc_id", "run").agg(*bounds).drop("run")


def find_repeated_passages(
    docs: DataFrame,
    unit: str = "line",
    min_words: int = 25,
    rank: Column | None = None,
    window_words: int | None = 50,
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``end`` and ``n_words`` for each passage to remove.

    Offsets are character positions in the original text. A ``line`` or ``paragraph`` is removed if it has an earlier
    occurrence, ordered by ``rank`` (numeric, nulls last), then document id, then position in the document. Units
    shorter than ``min_words`` are exempt, which preserves common phrases in otherwise original text. Set
    ``min_words=1`` to remove every duplicate unit.

    Every word in a window of ``window_words`` words that occurs earlier is also removed, regardless of the surrounding
    line breaks and punctuation; pass None to disable this. A passage is a maximal run of removed words. Matching
    ignores case and whitespace.

    Null, empty and blank texts have no units. Texts are never truncated. Rows with a null id are dropped, ids are
    deduplicated, other columns are ignored, and empty input produces empty output.
    """
    if unit not in LINE_FEEDS_BY_UNIT or (
        window_words is not None and window_words < 1
    ):
        raise ValueError(
            f"unit must be one of {', '.join(LINE_FEEDS_BY_UNIT)}, and a window must have a word"
        )
    docs = deduplicate_by_key(docs)
    texts = docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty().cast("binary").alias("text")
    )

    def add_rank(spans: DataFrame) -> DataFrame:
        if rank is None:
            return spans.withColumn("rank", F.lit(0.0))
        ranks = docs.select(
            "doc_id", F.coalesce(rank.cast("double"), F.lit(float("nan"))).alias("rank")
        )
        return spans.join(ranks.hint("shuffle_hash"), "doc_id")

    with temporary_tables(docs.sparkSession) as keep:
        duplicates, first_occurrences = _find_duplicate_spans(
            keep(add_rank(_hash_spans(texts, unit, window_words)), "spans"), keep
        )
        to_remove = [duplicates.where(f"is_unit AND until - first >= {min_words}")]
        if window_words:
            candidates = _filter_by_shared_anchor(
                first_occurrences.where("anchor IS NOT NULL"), keep
            )
            windows = keep(
                add_rank(_hash_windows(texts, candidates, window_words, keep)),
                "windows",
            )
            to_remove += [
                duplicates.where("NOT is_unit"),
                _find_duplicate_spans(windows, keep)[0],
            ]
        passages = _merge_spans(
            reduce(
                DataFrame.union,
                (spans.select("doc_id", *_SPAN_BOUND_COLS) for spans in to_remove),
            )
        )
        return materialize(
            passages.selectExpr("doc_id", "start", "end", "until - first AS n_words"),
            "passages",
        )


def group_passages_by_document(passages: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a sorted array of ``removed`` spans for each document with at least one passage."""
    return passages.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed")
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove a sorted array of spans from ``text``. Return the text unchanged if ``spans`` is null."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(text))
    kept_segments = F.zip_with(
        starts, ends, lambda start, end: F.substring(text, start + 1, end - start)
    )
    return F.when(spans.isNull(), text).otherwise(F.array_join(kept_segments, ""))


def drop_repeated_passages(
    docs: DataFrame,
    unit: str = "line",
    min_words: int = 25,
    rank: Column | None = None,
    window_words: int | None = 50,
) -> DataFrame:
    """Remove the passages found by :func:`find_repeated_passages`, preserving all columns. Null texts stay null."""
    spans_by_doc = group_passages_by_document(
        find_repeated_passages(docs, unit, min_words, rank, window_words)
    )
    joined, decision_col = join_decisions(
        deduplicate_by_key(docs), spans_by_doc, "left"
    )
    return replace_text(
        joined, remove_spans(F.col("text"), F.col(decision_col)["removed"])
    ).drop(decision_col)
