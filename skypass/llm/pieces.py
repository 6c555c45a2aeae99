"""SentencePiece encoding and decoding for DataFrames. Each task compiles the model once, and no shuffle is needed."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skypass.llm.corpus import release_memory, split_batch, split_text_batches
from skypass.llm.piece_model import UNKNOWN, PieceModel, read_piece_model
from skypass.llm.transducer import Transducer, get_piece_bytes

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_MODEL = "piece_bpe_32k.model"

_ENCODED_SCHEMA = (
    "doc_id bigint, n_pieces int, piece_ids array<int>, round_trip boolean"
)
_IDS_PER_SLICE = 1_000_000


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of ``filename`` in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    if not (directory := directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)):
        raise ValueError(
            f"name the folder that holds {filename}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(directory) / filename


def load_default_piece_model(directory: str | None = None) -> PieceModel:
    """Load the default model. See :func:`resolve_tokenizer_path` for how the file is located."""
    return read_piece_model(resolve_tokenizer_path(DEFAULT_MODEL, directory))


def _decode(
    id_lists: pa.ListArray, model: PieceModel, piece_bytes: pa.Array
) -> pa.Array:
    """Decode id lists to UTF-8 by concatenating their piece bytes and stripping the normaliser's prefix space."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    lengths = id_lists.value_lengths().fill_null(0).to_numpy()
    ids = np.where(
        (ids >= 0) & (ids < len(piece_bytes)), ids, model.kinds.index(UNKNOWN)
    )
    pieces = pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)), piece_bytes.take(ids), mask=id_lists.is_null()
    )
    texts = pc.binary_join(pieces, b"")
    if not model.adds_prefix:
        return texts
    return pc.if_else(
        pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, b""), texts
    )


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize each text, returning ``doc_id``, ``n_pieces``, ``piece_ids`` and ``round_trip``.

    ``round_trip`` indicates whether the ids decode to the original text. It is false if the text contains the
    SentencePiece whitespace marker (U+2581) or anything else that the model's normaliser changes. A model without byte
    fallback emits the unknown id for each out-of-vocabulary character. Ties between equal-cost segmentations are broken
    in favour of the longer last piece.

    Each input row produces one output row, including duplicates and rows with a null id. A null text produces nulls and
    an empty text produces no ids. Texts and words may be of any length. Other columns are ignored, and empty input
    produces empty output.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        transducer = Transducer(model)
        piece_bytes = pa.array(get_piece_bytes(model))
        for chunk in split_text_batches(batches):
            texts = chunk["text"]
            encoded = [
                transducer.encode(text.decode(errors="replace")) if text else b""
                for text in texts.to_pylist()
            ]
            ids = np.frombuffer(b"".join(encoded), "<i4")
            offsets = np.cumsum([0, *map(len, encoded)]) // 4
            id_lists = pa.ListArray.from_arrays(offsets, ids, mask=texts.is_null())
            columns = [
                chunk["doc_id"],
                id_lists.value_lengths(),
                id_lists,
                pc.equal(_decode(id_lists, model, piece_bytes), texts),
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "n_pieces", "piece_ids", "round_trip"]
            )

    return docs.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("binary")
    ).mapInArrow(encode_batches, _ENCODED_SCHEMA)


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``piece_ids``, returning ``doc_id`` and ``text``.

    Control pieces are omitted. Unknown, null and out-of-range ids decode to a double question mark (U+2047) surrounded
    by spaces, and invalid UTF-8 becomes the replacement character. A null list produces a null text and an empty list
    produces an empty string. Each input row produces one output row, other columns are ignored, and empty input
    produces empty output.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_bytes = pa.array(get_piece_bytes(model))
        for batch in batches:
            for chunk in split_batch(
                batch,
                batch["piece_ids"].value_lengths().fill_null(0).to_numpy(),
                _IDS_PER_SLICE,
            ):
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "text": _decode(chunk["piece_ids"], model, piece_bytes),
                    }
                )

    id_lists = encoded.select(
        F.col("doc_id").cast("bigint"), F.col("piece_ids").cast("array<int>")
    )
    decoded = id_lists.mapInArrow(decode_batches, "doc_id bigint, text binary")
    return decoded.withColumn("text", F.make_valid_utf8(F.col("text").cast("string")))
