"""Compressed n-gram blocks, with one row per language and shard.

One row per n-gram would be many times the size of the text. N-grams are sharded by their own key, never by one of their
tokens, so very common words do not cause skew.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skypass.llm.corpus import release_memory, text_or_empty, split_text_batches

# Shard id of the n-grams that are broadcast to every task.
BROADCAST_SHARD = -1

WEIGHT_COLS = ("weight", "left_out")
WEIGHT_BLOCK_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "shard": pa.int64(),
        **dict.fromkeys(("keys", *WEIGHT_COLS), pa.binary()),
    }
)


def select_language_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``lang`` (``und`` if null), ``text`` as UTF-8 bytes, and any extra columns."""
    language = F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang")
    return docs.select(
        language, text_or_empty().cast("binary").alias("text"), *extra_cols
    )


def replace_text_with_digest(texts: DataFrame) -> DataFrame:
    """Replace ``text`` in the output of :func:`select_language_texts` with its ``digest`` and ``n_bytes``.

    ``n_bytes`` includes one extra byte for the end of the text.
    """
    return texts.withColumns(
        {"digest": F.xxhash64("lang", "text"), "n_bytes": F.length("text") + 1}
    ).drop("text")


def split_by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch into one batch per ``lang``."""
    for batch in batches:
        for language in batch["lang"].unique():
            yield batch.filter(pc.equal(batch["lang"], language))


def split_language_text_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield single-language batches with a few megabytes of text each."""
    yield from split_text_batches(split_by_language(batches))
    release_memory()


def pack_array(values: np.ndarray, dtype: str) -> bytes:
    """Compress an array with Zstandard, grouping bytes of equal significance (byte shuffle) for a better ratio."""
    byte_planes = (
        values.astype(dtype).view(np.uint8).reshape(-1, np.dtype(dtype).itemsize).T
    )
    compressor = zstandard.ZstdCompressor(level=1).compressobj(byte_planes.size)
    blocks = (
        compressor.compress(plane.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in byte_planes
    )
    return b"".join(blocks) + compressor.flush()


def unpack_array(packed: bytes, dtype: str) -> np.ndarray:
    """Restore an array compressed by :func:`pack_array`."""
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return np.stack(byte_planes, axis=1).view(dtype).ravel()


def compress(values: np.ndarray) -> tuple[bytes, bytes]:
    """Dictionary-encode an array, returning its distinct values and the packed codes.

    A code is 0 for the first occurrence of a value, and otherwise its 1-based index in the dictionary.
    """
    codes, dictionary = pd.factorize(values)
    is_new = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    return dictionary.astype("<i8").tobytes(), pack_array(
        np.where(is_new, 0, codes + 1), "<i4"
    )


def decompress(dictionary: bytes, packed_codes: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`compress` into the distinct values and each original value's index into them."""
    codes = unpack_array(packed_codes, "<i4")
    return (
        np.frombuffer(dictionary, "<i8"),
        np.where(codes, codes, np.cumsum(codes == 0)) - 1,
    )


def assign_shards(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition keys into shards, so that a shard's sorted keys share their leading bits."""
    return ((keys.view(np.uint64) >> 32) * np.uint64(n_shards) >> 32).astype(
        np.min_scalar_type(-n_shards)
    )


def group_by_shard(shards: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct shard id and the indices at which it occurs, both in ascending order."""
    sort_order = np.argsort(shards, kind="stable")
    sorted_shards = shards[sort_order]
    for indices in filter(
        len,
        np.split(
            sort_order, np.flatnonzero(sorted_shards[1:] != sorted_shards[:-1]) + 1
        ),
    ):
        yield int(shards[indices[0]]), indices


def rows_to_batch(rows: Iterable[Sequence], schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from rows whose values are in schema field order."""
    return pa.RecordBatch.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def build_weight_blocks(
    lang: str, shards: np.ndarray, keys: np.ndarray, weights: Sequence[np.ndarray]
) -> pa.RecordBatch:
    """Pack distinct n-gram keys and their two integer weights into one :data:`WEIGHT_BLOCK_SCHEMA` row per shard."""
    rows = []
    for shard, indices in group_by_shard(shards):
        indices = indices[np.argsort(keys[indices])]
        rows.append(
            (
                lang,
                shard,
                pack_array(keys[indices], "<i8"),
                *(pack_array(weight[indices], "<i4") for weight in weights),
            )
        )
    return rows_to_batch(rows, WEIGHT_BLOCK_SCHEMA)


class WeightTable:
    """In-memory lookup table of n-gram weights, built from :data:`WEIGHT_BLOCK_SCHEMA` rows."""

    def __init__(self, blocks: pa.Table):
        def unpack_column(name: str, dtype: str) -> np.ndarray:
            return np.concatenate(
                [
                    np.empty(0, np.int64),
                    *(unpack_array(block.as_py(), dtype) for block in blocks[name]),
                ]
            )

        self._index = pd.Index(unpack_column("keys", "<i8"))
        # The index returns -1 for an unknown n-gram, which selects the zero weights appended at the end.
        self._weights = np.stack(
            [np.append(unpack_column(name, "<i4"), 0) for name in WEIGHT_COLS]
        )

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the keys that were found, and the weights with one row per name in :data:`WEIGHT_COLS`."""
        indices = self._index.get_indexer(keys)
        return indices >= 0, self._weights.take(indices, axis=1)
