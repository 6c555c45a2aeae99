"""Pack tokenized documents into training sequences with little padding and few document splits.

Each document is split into full-length pieces and a remainder. Only the histogram of piece lengths (at most one row per
length) is collected to the driver, where :mod:`skypass.llm.bin_slack` bin-packs the lengths into sequences. This yields
a list of slots for each length, and each piece is assigned the slot matching its rank among pieces of that length.

Pieces that cannot be packed tightly, for example when most documents are duplicates of one, are concatenated instead
and split at sequence boundaries. This keeps padding low on any corpus.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skypass.llm.bin_slack import pack_windows
from skypass.llm.corpus import split_batch
from skypass.llm.tokens import TokenizedCorpus
from skypass.llm.words import offsets_from_sizes
from skypass.operators.joins import lookup_join
from skypass.operators.partitioning import default_partitions, partitions_for_rows

_PIECE_COLS = ("start", "length", "sequence_id", "offset")
_ID_BYTES = 4
_BYTES_PER_SLICE = 2_000_000

# Pieces with ranks in [first_rank, end_rank) are placed in contiguous groups of ``abreast``, starting at ``position``
# and advancing by ``stride`` per group. Positions are global token offsets across all sequences, including padding.
_PLACEMENT_COLS = ("length", "first_rank", "end_rank", "position", "abreast", "stride")


def _compute_placements(
    histogram: Mapping[int, int], capacity: int, max_slack: int
) -> Iterator[tuple[int, ...]]:
    n_placed, end = Counter(), 0
    for counts, n_windows in pack_windows(histogram, capacity, max_slack):
        position = end
        for length, count in sorted(counts.items(), reverse=True):
            yield length, n_placed[length], n_placed[
                length
            ] + count * n_windows, position, count, capacity
            n_placed[length] += count * n_windows
            position += length * count
        end += n_windows * capacity
    for length, count in sorted((Counter(histogram) - n_placed).items()):
        yield length, n_placed[length], histogram[length], end, 1, length
        end += length * count


def _rank_pieces(pieces: DataFrame, n_pieces: int) -> DataFrame:
    """Add a zero-based ``rank`` within each piece length, ordered by hash to spread out adjacent documents.

    The hash range is split into bands that are ranked separately, so a common length does not skew a single task.
    """
    spark = pieces.sparkSession
    n_bits = max(
        default_partitions(spark), partitions_for_rows(spark, n_pieces)
    ).bit_length()
    sort_hash = F.xxhash64("doc_id", "start")
    pieces = pieces.withColumns(
        {"lot": sort_hash, "band": F.shiftright(sort_hash, 64 - n_bits)}
    )
    band_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("band")
    ) - F.col("count")
    bands = (
        pieces.groupBy("length", "band")
        .count()
        .select("length", "band", band_offset.alias("before"))
    )
    rank_in_band = F.row_number().over(
        Window.partitionBy("length", "band").orderBy("lot", "doc_id", "start")
    )
    ranked = pieces.withColumn("in_band", rank_in_band).join(
        bands.hint("merge"), ["length", "band"]
    )
    return ranked.selectExpr(
        "doc_id", "start", "length", "before + in_band - 1 AS rank"
    )


def plan_packing(
    doc_sizes: DataFrame, capacity: int = 4096, max_slack: int = 8
) -> DataFrame:
    """Assign each document piece to a sequence, given unique ``doc_id`` values and their ``n_tokens``.

    Each row has ``doc_id``, the piece's ``start`` and ``length`` in that document, and its ``offset`` in the sequence
    ``sequence_id``. Sequences are numbered consecutively from 0 and filled contiguously from offset 0. All but the last
    have at most ``max_slack`` unused tokens. The result is independent of partitioning; pieces of equal length are
    ordered by a hash of their id and start. Documents with a null or zero size produce no pieces.
    """
    if capacity < 1 or max_slack < 0:
        raise ValueError("capacity must be at least 1 and max_slack at least 0")
    start_expr = f"explode(sequence(0L, n_tokens - 1, {capacity})) AS start"
    pieces = doc_sizes.where("n_tokens > 0").selectExpr(
        "doc_id", "n_tokens", start_expr
    )
    pieces = pieces.selectExpr(
        "doc_id", "start", f"least(n_tokens - start, {capacity}) AS length"
    )

    histogram = dict(
        zip(
            *pieces.groupBy("length").count().toArrow().to_pydict().values(),
            strict=True,
        )
    )
    rows = np.array(
        list(_compute_placements(histogram, capacity, max_slack)), np.int64
    ).reshape(-1, len(_PLACEMENT_COLS))
    placements = doc_sizes.sparkSession.createDataFrame(
        pa.table(list(rows.T), list(_PLACEMENT_COLS))
    )
    placed_pieces = lookup_join(
        _rank_pieces(pieces, sum(histogram.values())),
        placements,
        ["length"],
        salt=["rank"],
        condition=F.expr("rank >= first_rank AND rank < end_rank"),
        lookup_rows=len(rows),
    )
    position_expr = "position + (rank - first_rank) div abreast * stride + (rank - first_rank) % abreast * length"
    sequence_id_expr = f"explode(sequence(first div {capacity}, (first + length - 1) div {capacity})) AS sequence_id"
    return (
        placed_pieces.selectExpr(
            "doc_id", "start", "length", f"{position_expr} AS first"
        )
        .selectExpr("*", sequence_id_expr)
        .selectExpr("*", f"first - sequence_id * {capacity} AS shift")
        .selectExpr(
            "doc_id",
            "start - least(shift, 0) AS start",
            f"least(shift + length, {capacity}) - greatest(shift, 0) AS length",
            "sequence_id",
            "greatest(shift, 0) AS offset",
        )
    )


def _split_id_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from split_batch(
            batch, pc.binary_length(batch["ids"]).to_numpy(), _BYTES_PER_SLICE
        )


def pack_pieces(
    corpus: TokenizedCorpus, capacity: int = 4096, max_slack: int = 8
) -> DataFrame:
    """Return the pieces from :func:`plan_packing` with ``doc_tokens`` and ``ids`` as little-endian 32-bit integers.

    Every token belongs to exactly one piece, and documents are never truncated. Edge-case documents are handled
    upstream by :func:`skypass.llm.tokens.tokenize_documents`. Empty input produces empty output.
    """
    id_type = corpus.id_type

    def slice_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _split_id_batches(batches):
            doc_indices, pieces = (
                pc.list_parent_indices(chunk["pieces"]),
                chunk["pieces"].flatten(),
            )
            ids = [
                np.frombuffer(id_bytes, id_type).astype("<u4")
                for id_bytes in chunk["ids"].to_pylist()
            ]
            spans = zip(
                *(column.to_numpy() for column in (doc_indices, *pieces.flatten()[:2])),
                strict=True,
            )
            piece_ids = pa.array(
                [
                    ids[doc_idx][start : start + n].tobytes()
                    for doc_idx, start, n in spans
                ],
                pa.binary(),
            )
            columns = [
                chunk["doc_id"].take(doc_indices),
                chunk["n_tokens"].take(doc_indices),
                *pieces.flatten(),
                piece_ids,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "doc_tokens", *_PIECE_COLS, "ids"]
            )

    plan = plan_packing(
        corpus.documents.select("doc_id", "n_tokens"), capacity, max_slack
    )
    plan = plan.groupBy("doc_id").agg(
        F.collect_list(F.struct(*_PIECE_COLS)).alias("pieces")
    )
    fields = ", ".join(
        f"{name} bigint" for name in ("doc_id", "doc_tokens", *_PIECE_COLS)
    )
    return corpus.documents.join(plan.hint("shuffle_hash"), "doc_id").mapInArrow(
        slice_pieces, f"{fields}, ids binary"
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Combine the output of :func:`pack_pieces` into one row per ``sequence_id``, with ``input_ids`` and ``pieces``.

    Each sequence is padded to ``capacity`` unless its length is a power of two.
    """
    padding = np.full(capacity, pad_id, "<u4").tobytes()

    def pad_sequence(ids: bytes) -> bytes:
        return (
            ids
            if (len(ids) // _ID_BYTES).bit_count() == 1
            else ids + padding[len(ids) :]
        )

    def build_input_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _split_id_batches(batches):
            rows = [pad_sequence(ids) for ids in chunk["ids"].to_pylist()]
            offsets = offsets_from_sizes([len(row) // _ID_BYTES for row in rows])
            input_ids = pa.ListArray.from_arrays(
                offsets, np.frombuffer(b"".join(rows), "<i4")
            )
            yield chunk.drop_columns("ids").append_column("input_ids", input_ids)

    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids"))
    ).alias("pieces")
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces)
    sequences = sequences.select(
        "sequence_id",
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
    )
    return sequences.mapInArrow(
        build_input_ids, f"{sequences.drop('ids').schema.toDDL()}, input_ids array<int>"
    )
