"""Shared helpers for corpus operators: input tables, deduplication by id, and batched text processing.

A documents table has ``doc_id`` and ``text`` columns. Operators work on narrow tables keyed by ``doc_id`` and join back
to the documents only through this module, so extra columns can have any name and text is shuffled at most once.
"""

import ctypes
import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from skypass.operators.joins import can_broadcast

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# A word is a run of characters other than ASCII whitespace, consistent with ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Target bytes of text that a Python task processes at a time. A single long document can exceed it.
_BYTES_PER_SLICE = 2_000_000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, including any columns beyond those listed in :data:`SCHEMAS`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicate_by_key(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop rows with a null key and deduplicate the rest, keeping the row whose JSON representation sorts first.

    The duplicate check reads only the key column. If all keys are unique, the full rows are not shuffled.
    """
    df = df.where(F.col(key).isNotNull())
    if df.groupBy(key).agg(F.count("*").alias("n_rows")).where("n_rows > 1").isEmpty():
        return df
    rows = df.select(F.struct("*").alias("row"))
    return (
        rows.groupBy(F.col("row")[key])
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )


def collect_hash_sample(
    df: DataFrame, key: str, n_rows: int, seed: int = 0
) -> pa.Table:
    """Collect the ``n_rows`` rows with the lowest key hashes, or all rows if there are fewer.

    Rows whose hash is far above the expected cutoff are filtered out first. Otherwise every task would send its own
    top ``n_rows``.
    """
    unit_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(f"sample/{seed}"), key), 1
    ) / float(1 << 63)
    candidates = df.where(
        unit_hash <= (n_rows + 10 * math.sqrt(n_rows) + 20) / max(df.count(), 1)
    )
    return candidates.orderBy(unit_hash, key).limit(n_rows).toArrow()


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def split_batch(
    batch: pa.RecordBatch, row_sizes: np.ndarray, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into consecutive slices whose row sizes sum to roughly ``target_size``."""
    slice_ids = (np.cumsum(row_sizes, dtype=np.int64) - row_sizes) // target_size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    for start, length in zip(
        starts, np.diff(starts, append=len(row_sizes)), strict=True
    ):
        yield batch.slice(start, length)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int = _BYTES_PER_SLICE
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of roughly ``n_bytes`` of ``text`` to bound the memory used by Python objects."""
    for batch in batches:
        yield from split_batch(
            batch, pc.binary_length(batch["text"]).fill_null(0).to_numpy(), n_bytes
        )


def release_memory() -> None:
    """Release memory that Arrow and libc retain from a reused worker's earlier tasks, since Python cannot reuse it."""
    pa.default_memory_pool().release_unused()
    with suppress(AttributeError, OSError, TypeError):
        ctypes.CDLL(None).malloc_trim(0)


def map_texts(
    docs: DataFrame, func: Callable[[bytes], tuple], fields_ddl: str
) -> DataFrame:
    """Apply ``func`` to each full text and return ``doc_id`` plus the result columns declared in ``fields_ddl``.

    Text is passed as UTF-8 bytes, with null treated as empty.
    """
    schema = StructType.fromDDL(f"doc_id bigint, {fields_ddl}")
    result_type = to_arrow_type(StructType(schema.fields[1:]))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            results = pa.array(
                [func(text) for text in batch["text"].to_pylist()], result_type
            )
            yield pa.record_batch(
                [batch["doc_id"], *results.flatten()], names=schema.names
            )

    texts = docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty().cast("binary").alias("text")
    )
    return texts.mapInArrow(process_batches, schema)


def join_decisions(
    docs: DataFrame, decisions: DataFrame, how: str = "inner"
) -> tuple[DataFrame, str]:
    """Join documents to a narrow table with at most one row per ``doc_id``. A shuffle hash join avoids sorting text.

    Returns the documents with the matching row as an extra struct column, and that column's name, which is chosen not
    to collide with existing columns.
    """
    struct_col = "_decision"
    while struct_col in (column.lower() for column in docs.columns):
        struct_col += "_"
    decision_structs = decisions.select(F.struct("*").alias(struct_col)).hint(
        "shuffle_hash"
    )
    return (
        docs.join(
            decision_structs, F.col("doc_id") == F.col(struct_col)["doc_id"], how
        ),
        struct_col,
    )


def _filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join on ``doc_id``. Ids are eight bytes each, so the row count decides whether to broadcast."""
    strategy = (
        "broadcast" if can_broadcast(docs.sparkSession, ids.count()) else "shuffle_hash"
    )
    return docs.join(ids.select("doc_id").hint(strategy), "doc_id", how).to(docs.schema)


def select_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``ids``."""
    return _filter_by_ids(docs, ids, "left_semi")


def exclude_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``ids``."""
    return _filter_by_ids(docs, ids, "left_anti")


def replace_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars`` if that column exists."""
    docs = docs.withColumn("text", text)
    return (
        docs.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else docs
    )
