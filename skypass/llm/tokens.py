"""Tokenize documents using a tokenizer file from the ``tokenizers`` library.

Token ids are packed into one binary value per document, at two bytes per id when the vocabulary allows. Spark stores and
shuffles this far more cheaply than an array of integers.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skypass.llm.corpus import deduplicate_by_key, text_or_empty, split_text_batches
from skypass.llm.words import offsets_from_sizes, split_words
from skypass.session import session_settings
from skypass.sources.scratch import materialize

# Per-worker word cache budget, bytes of text per cache lookup, and uncached words per tokenizer call.
_MEMORY_BYTES = 80_000_000
_LOOKUP_BYTES = 16_000_000
_WORDS_PER_CALL = 500

_WHITESPACE_PROBE_TEXT = (
    " It's 10\t\tdays,  or\r\nso .\x0b\N{COMBINING ACUTE ACCENT}a ΟΔΟΣ\x0cΣ\n"
)


@dataclass(frozen=True)
class TokenizedCorpus:
    """``documents`` has ``doc_id``, ``n_tokens`` and ``ids``, the raw bytes of a NumPy array with dtype ``id_type``."""

    documents: DataFrame
    id_type: str


class _CachingEncoder:
    """Per-worker tokenizer that caches encoded words in two flat arrays, which use a sixth of the memory of a dict."""

    def __init__(self, definition: str, id_type: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._id_type = np.dtype(id_type)
        self._words = self._ids = pa.array([], pa.binary())

    def whole(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        """Encode each text in full, bypassing the cache, and return its packed token ids."""
        strings = [text.decode(errors="replace") for text in texts.to_pylist()]
        id_lists = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        offsets = (
            offsets_from_sizes(np.fromiter(map(len, id_lists), np.int64))
            * self._id_type.itemsize
        )
        buffers = offsets.astype(np.int32), np.fromiter(
            chain.from_iterable(id_lists), self._id_type
        )
        return pa.Array.from_buffers(
            pa.binary(), len(id_lists), [None, *map(pa.py_buffer, buffers)]
        )

    def _of_distinct(self, words: pa.BinaryArray) -> pa.BinaryArray:
        if self._words.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be seen early.
            self._words, self._ids = (
                cached[: len(cached) // 2] for cached in (self._words, self._ids)
            )
        word_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices.drop_null()] = np.flatnonzero(
            word_indices.is_valid()
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        new_ids = (
            self.whole(new_words.slice(k, _WORDS_PER_CALL))
            for k in range(0, len(new_words), _WORDS_PER_CALL)
        )
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_indices)

    def by_word(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        """Encode each text word by word and concatenate the token ids. Only cache misses go to the tokenizer."""
        words, offsets = split_words(texts)
        ids = self._of_distinct(words.dictionary).take(words.indices)
        return pc.binary_join(pa.ListArray.from_arrays(offsets, ids), b"")


def tokenize_documents(
    docs: DataFrame, tokenizer_path: str | Path, end_id: int, by_word: bool = False
) -> TokenizedCorpus:
    """Tokenize each document without adding special tokens, append ``end_id``, and materialize the result.

    ``tokenizer_path`` is a local file. Set ``by_word`` for a tokenizer that splits on whitespace and discards it: each
    worker then caches encoded words, which gives the same ids several times faster. A ``ValueError`` is raised if the two
    modes disagree on a probe text. A special token's string in a text is encoded as that token, as in the library.

    Null texts are treated as empty. Empty and blank texts are tokenized as usual and still get the end id. The file's
    truncation and padding settings are disabled, so texts of any length are encoded in full. Rows with a null id are
    dropped, duplicate ids count once, extra columns are ignored, and empty input produces empty output.
    """
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    definition = tokenizer.to_str()
    id_type = "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
    end_id_bytes = np.array([end_id], id_type).tobytes()
    if by_word:
        probe_encoder = _CachingEncoder(definition, id_type)
        probe = pa.array([_WHITESPACE_PROBE_TEXT.encode()])
        if probe_encoder.by_word(probe) != probe_encoder.whole(probe):
            raise ValueError(
                f"{tokenizer_path} does not drop white space, so it cannot encode word by word"
            )

    # A worker retains a broadcast value while its tasks use it, so the word cache stored there is reused across tasks.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Otherwise the library would start one thread per core in every task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if "encoder" not in (worker_state := broadcast_state.value):
            worker_state["encoder"] = _CachingEncoder(
                worker_state["definition"], id_type
            )
        encode = (
            worker_state["encoder"].by_word
            if by_word
            else worker_state["encoder"].whole
        )
        for chunk in (
            split_text_batches(batches, _LOOKUP_BYTES)
            if by_word
            else split_text_batches(batches)
        ):
            ids = pc.binary_join_element_wise(encode(chunk["text"]), end_id_bytes, b"")
            yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": ids})

    texts = deduplicate_by_key(docs).select(
        F.col("doc_id").cast("bigint"), text_or_empty().cast("binary").alias("text")
    )
    encoded = texts.mapInArrow(encode_batches, "doc_id bigint, ids binary")
    encoded = encoded.selectExpr(
        "doc_id", f"length(ids) div {len(end_id_bytes)} AS n_tokens", "ids"
    )
    with session_settings(
        docs.sparkSession, {"spark.sql.parquet.compression.codec": "zstd"}
    ):
        return TokenizedCorpus(materialize(encoded, "token-ids"), id_type)
