"""Detect and collapse periodic runs in texts: spans in which the same word sequence repeats consecutively.

A run of period q is a span in which words q positions apart are equal. Any run long enough to qualify covers a point on
a sampling grid whose spacing grows with q, so the grids for all periods total only about n log n points. At each point,
a :class:`skypass.llm.recompression.Grammar` computes the longest common extension in both directions, giving the run's
exact boundaries. Each task builds one grammar per few megabytes of text, and no text is shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skypass.llm.corpus import (
    deduplicate_by_key,
    split_batch,
    text_or_empty,
    split_text_batches,
    join_decisions,
    replace_text,
)
from skypass.llm.recompression import BACKWARDS, FORWARDS, Grammar
from skypass.llm.words import concat_ranges, offsets_from_sizes, split_words
from skypass.sources.scratch import materialize

_RUN_FIELDS = ("start", "length", "period")
_RUNS_SCHEMA = "doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, kept binary"
_POINTS_AT_ONCE = 500_000


def _generate_candidates(
    starts: np.ndarray, sizes: np.ndarray, min_length: int, min_repeats: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of grid point positions and periods for texts with the given starts and sizes."""
    n_periods = sizes // min_repeats
    periods = concat_ranges(n_periods) + 1
    spacings = np.maximum(min_length, min_repeats * periods) - periods
    n_points = (np.repeat(sizes, n_periods) - periods) // spacings
    first_points = np.repeat(starts, n_periods) + spacings - 1
    grids = pa.record_batch(
        {"first": first_points, "spacing": spacings, "period": periods, "n": n_points}
    )
    for chunk in split_batch(grids, n_points, _POINTS_AT_ONCE):
        first, spacing, period, n = (column.to_numpy() for column in chunk.columns)
        yield np.repeat(first, n) + concat_ranges(n) * np.repeat(spacing, n), np.repeat(
            period, n
        )


def find_runs(
    codes: np.ndarray, offsets: np.ndarray, min_length: int, min_repeats: int
) -> np.ndarray:
    """Find the runs in dictionary-encoded word ``codes``, where ``offsets`` marks the text boundaries.

    Return rows of (text index, start, length, period), sorted by text index, start and period.
    """
    # Insert a unique sentinel at each text boundary so that extensions cannot cross it.
    sequence = np.insert(codes + len(offsets), offsets, np.arange(len(offsets)))
    starts = offsets[:-1] + np.arange(1, len(offsets))
    grammar = Grammar(sequence)
    matches = [np.empty((0, len(_RUN_FIELDS)), np.int64)]
    for positions, periods in _generate_candidates(
        starts, np.diff(offsets), min_length, min_repeats
    ):
        is_match = sequence[positions] == sequence[positions + periods]
        positions = positions[is_match]
        periods = periods[is_match]
        backward_lengths = grammar.extensions(
            positions - 1, positions + periods - 1, BACKWARDS
        )
        lengths = (
            backward_lengths
            + periods
            + grammar.extensions(positions, positions + periods, FORWARDS)
        )
        is_long_enough = lengths >= np.maximum(min_length, min_repeats * periods)
        matches.append(
            np.column_stack([positions - backward_lengths, lengths, periods])[
                is_long_enough
            ]
        )

    # Multiples of a run's period match the same span, so keep only the smallest period.
    # If two runs share a start, the longer one has the longer period.
    unique_matches = np.unique(np.concatenate(matches), axis=0)
    runs = unique_matches[
        np.diff(unique_matches[:, :2], axis=0, prepend=-1).any(axis=1)
    ]
    text_indices = np.searchsorted(starts, runs[:, 0], "right") - 1
    return np.column_stack(
        [text_indices, runs[:, 0] - starts[text_indices], runs[:, 1:]]
    )


def _compute_run_columns(
    texts: pa.BinaryArray, min_length: int, min_repeats: int
) -> dict[str, pa.Array]:
    words, offsets = split_words(texts)
    text_indices, starts, lengths, periods = find_runs(
        words.indices.to_numpy(), offsets, min_length, min_repeats
    ).T
    runs = pa.StructArray.from_arrays([starts, lengths, periods], _RUN_FIELDS)

    run_starts = offsets[text_indices] + starts
    n_opened, n_closed = (
        np.bincount(run_starts + shift, minlength=len(words) + 1)
        for shift in (periods, lengths)
    )
    is_kept = np.cumsum(n_opened - n_closed)[:-1] == 0
    kept_words = pa.ListArray.from_arrays(
        offsets_from_sizes(is_kept)[offsets], words.filter(is_kept).dictionary_decode()
    )
    return {
        "n_words": pa.array(np.diff(offsets)),
        "runs": pa.ListArray.from_arrays(
            np.searchsorted(text_indices, np.arange(len(offsets))), runs
        ),
        "kept": pc.binary_join(kept_words, b" "),
    }


def find_periodic_runs(
    docs: DataFrame, min_length: int = 6, min_repeats: int = 4
) -> DataFrame:
    """Return each document's ``n_words``, its ``runs``, and its ``collapsed`` text with the repetitions removed.

    A run has a ``start`` (zero-based word index), a ``length`` and its smallest ``period``. It spans at least
    ``min_length`` words and ``min_repeats`` periods, and cannot be extended in either direction. Runs may overlap and
    are sorted by start, then period. A word is dropped if it falls after the first period of any run containing it; the
    remaining words are joined with single spaces. Words are compared exactly.

    Null, empty and blank texts have no words or runs, and collapse to an empty string. Texts are searched in full for
    every period, using about 200 bytes of memory per word. Rows with a null id are dropped, ids are deduplicated, other
    columns are ignored, and empty input produces empty output.
    """
    if min_repeats < 2:
        raise ValueError("a run must have at least two periods")

    def detect_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_text_batches(batches):
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    **_compute_run_columns(chunk["text"], min_length, min_repeats),
                }
            )

    texts = deduplicate_by_key(docs).select(
        F.col("doc_id").cast("bigint"), text_or_empty().cast("binary").alias("text")
    )
    return texts.mapInArrow(detect_runs, _RUNS_SCHEMA).selectExpr(
        "* EXCEPT (kept)", "string(kept) AS collapsed"
    )


def collapse_runs(
    docs: DataFrame, min_length: int = 6, min_repeats: int = 4
) -> DataFrame:
    """Collapse the runs found by :func:`find_periodic_runs`, preserving all columns. Other texts are unchanged."""
    collapsed_texts = (
        find_periodic_runs(docs, min_length, min_repeats)
        .where("size(runs) > 0")
        .select("doc_id", "collapsed")
    )
    joined, decision_col = join_decisions(
        deduplicate_by_key(docs),
        materialize(collapsed_texts, "collapsed-texts"),
        "left",
    )
    return replace_text(
        joined, F.coalesce(F.col(decision_col)["collapsed"], "text")
    ).drop(decision_col)
