"""Line-level deduplication across documents, for removing boilerplate such as menus and footers.

Only hashes are shuffled. They are range-partitioned and sorted by hash, document and position, so each task streams
through them and only tracks the first document of the current hash. Partitioning on both hash and document avoids
skew: a line found in a third of all documents is spread over a third of the tasks. The result is a run-length encoded
bitmap per document, which :func:`apply_bitmaps` applies wherever the texts are read next.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skypass.llm.corpus import (
    map_texts,
    deduplicate_by_key,
    join_decisions,
    replace_text,
)
from skypass.operators.partitioning import default_partitions
from skypass.sources.scratch import materialize

_HASHED_LINES_SCHEMA = "n_lines int, lines array<struct<digest: binary, position: int>>"
_CANDIDATE_LINES_SCHEMA = (
    "digest binary, doc_id bigint, position int, is_repeat boolean"
)


def _hash_lines(text: bytes, min_length: int) -> tuple[int, list[tuple[bytes, int]]]:
    keys = [line.strip() for line in text.lower().split(b"\n")]
    long_enough = (
        len(key) >= 4 * min_length or len(key.decode(errors="replace")) >= min_length
        for key in keys
    )
    return len(keys), [
        (xxhash.xxh3_128_digest(keys[i]), i)
        for i, is_eligible in enumerate(long_enough)
        if is_eligible
    ]


def _scan_sorted_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a sorted partition's cross-document duplicate lines, plus the first occurrences of its boundary hashes.

    Only the first and last hash can continue in an adjacent partition. All other first occurrences are final and are
    not emitted.
    """
    last_digest = b""
    first_doc_id = 0
    at_start = True
    boundary_batches = []
    for batch in filter(len, batches):
        digests = batch["digest"]
        doc_ids = batch["doc_id"].to_numpy()
        prev_digests = pa.concat_arrays(
            [pa.array([last_digest], digests.type), digests[:-1]]
        )
        is_run_start = pc.not_equal(digests, prev_digests).to_numpy(
            zero_copy_only=False
        )
        run_ids = np.cumsum(is_run_start)
        first_doc_ids = np.concatenate([[first_doc_id], doc_ids[is_run_start]])
        is_repeat = doc_ids != first_doc_ids[run_ids]
        in_first_run = (run_ids == (0 if last_digest else 1)) & at_start

        flagged = batch.append_column("is_repeat", pa.array(is_repeat))
        yield flagged.filter(is_repeat | in_first_run)
        if is_run_start.any():
            boundary_batches.clear()
        if (
            is_boundary_row := (run_ids == run_ids[-1]) & ~is_repeat & ~in_first_run
        ).any():
            boundary_batches.append(flagged.filter(is_boundary_row))
        last_digest = digests[-1].as_py()
        first_doc_id = first_doc_ids[-1]
        at_start = in_first_run[-1]
    yield from boundary_batches


def _find_duplicate_lines(hashed: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and ``position`` of each line that also occurs in a document with a smaller id."""
    lines = hashed.select("doc_id", F.inline("lines")).select(
        "digest", "doc_id", "position"
    )
    partitioned = lines.repartitionByRange(
        default_partitions(hashed.sparkSession), "digest", "doc_id"
    )
    candidates = partitioned.sortWithinPartitions(
        "digest", "doc_id", "position"
    ).mapInArrow(_scan_sorted_partition, _CANDIDATE_LINES_SCHEMA)
    candidates = materialize(candidates, "line-repeats")

    first_doc_id = F.min("doc_id").over(Window.partitionBy("digest"))
    boundary_lines = candidates.where("NOT is_repeat").withColumn(
        "is_repeat", F.col("doc_id") > first_doc_id
    )
    return (
        candidates.unionByName(boundary_lines)
        .where("is_repeat")
        .select("doc_id", "position")
    )


def _run_length_encode(dropped: Column, n_lines: Column) -> Column:
    """Build a document's run-length encoded bitmap from the positions of its dropped lines."""
    next_positions = F.transform(dropped, lambda position: position + 1)
    boundaries = F.sort_array(
        F.concat(
            F.array_except(dropped, next_positions),
            F.array_except(next_positions, dropped),
        )
    )
    return F.zip_with(
        F.array_prepend(boundaries, 0),
        F.array_append(boundaries, n_lines),
        lambda start, end: end - start,
    )


def build_line_keep_bitmaps(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_dropped`` and the ``keep_runs`` bitmap for every document.

    Texts are split on line feeds. A line's deduplication key is the line with ASCII whitespace trimmed and A-Z
    lowercased. Lines whose key has at least ``min_length`` characters are kept only in the smallest ``doc_id`` that
    contains the key; repeats within that document are retained. ``keep_runs`` holds alternating counts of kept and
    dropped lines, and starts and ends with a kept count, which may be zero.

    A null or empty text counts as one empty line. Texts and lines may have any length. Rows with a null id are dropped,
    duplicate ids count once, other columns are ignored, and empty input produces empty output.
    """
    hashed = map_texts(
        deduplicate_by_key(docs),
        partial(_hash_lines, min_length=min_length),
        _HASHED_LINES_SCHEMA,
    )
    hashed = materialize(hashed, "line-hashes")
    dropped_by_doc = (
        _find_duplicate_lines(hashed)
        .groupBy("doc_id")
        .agg(F.collect_list("position").alias("dropped"))
    )
    dropped = F.coalesce("dropped", F.array().cast("array<int>"))
    bitmaps = hashed.join(dropped_by_doc, "doc_id", "left").select(
        "doc_id",
        F.col("n_lines").cast("bigint"),
        F.size(dropped).cast("bigint").alias("n_dropped"),
        _run_length_encode(dropped, F.col("n_lines")).alias("keep_runs"),
    )
    return materialize(bitmaps, "line-bitmaps")


def filter_lines(text: Column, keep_runs: Column) -> Column:
    """Return the lines of ``text`` that its bitmap keeps, joined by line feeds."""
    keep_mask = F.flatten(
        F.transform(
            keep_runs, lambda length, index: F.array_repeat(index % 2 == 0, length)
        )
    )
    lines = F.zip_with(
        F.split(text, "\n"), keep_mask, lambda line, keep: F.when(keep, line)
    )
    return F.when(F.size(keep_runs) > 1, F.array_join(lines, "\n")).otherwise(text)


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter each document's lines by its bitmap. Documents without a bitmap are unchanged."""
    joined, bitmap_col = join_decisions(
        docs, bitmaps.where("n_dropped > 0").select("doc_id", "keep_runs"), "left"
    )
    return replace_text(
        joined, filter_lines(F.col("text"), F.col(bitmap_col)["keep_runs"])
    ).drop(bitmap_col)


def drop_duplicate_lines(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """Remove the duplicate lines found by :func:`build_line_keep_bitmaps`, preserving all columns.

    A document that loses all its lines is kept with empty text.
    """
    return apply_bitmaps(
        deduplicate_by_key(docs), build_line_keep_bitmaps(docs, min_length)
    )
