"""Tests for transducer parity with the SentencePiece library and for encode/decode round trips in Spark."""

import gc
import os
import tracemalloc
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from skypass.llm.piece_model import read_piece_model
from skypass.llm.pieces import (
    DEFAULT_MODEL,
    TOKENIZER_DIR_ENV_VAR,
    decode_pieces,
    load_default_piece_model,
    encode_pieces,
)
from skypass.llm.queries import piece_encoding
from skypass.llm.transducer import Transducer
from tests.llm.corpora import (
    TextGenerator,
    collect_by_doc_id,
    make_documents_df,
    with_ignored_rows,
)

# Protobuf fields to append to a model file to change the model type, remove extra whitespace, or add a character map.
AS_UNIGRAM = b"\x12\x02\x18\x01"
AS_WORDS = b"\x12\x02\x18\x03"
SQUEEZING = b"\x1a\x02\x20\x01"
MODEL_WITH_CHARSMAP = SentencePieceNormalizer(
    rule_name="nmt_nfkc_cf", add_dummy_prefix=True, escape_whitespaces=True
).serialized_model_proto()
USER_DEFINED_PIECES_PROTO = b"".join(
    b"\x0a%c\x0a%c%b\x18\x04" % (len(text) + 4, len(text), text)
    for text in map(str.encode, ("<Ａ>", "<Ａ>=", "▁<q>"))
)

FRAGMENTS = [
    *"aeinst =-*.▁\n\t0é😀漢\0",
    "  ",
    "the",
    "ing",
    "==",
    "...",
    "<s>",
    "<0x41>",
    "tion",
    " un",
]
FRAGMENTS += [*"ﬁ①ＡE¨ｶﾞ̣́ ​각\x01", "<Ａ>", "<q>"]
TEXTS = st.text(max_size=40) | st.lists(st.sampled_from(FRAGMENTS), max_size=60).map(
    "".join
)


@pytest.fixture(scope="module")
def model():
    return load_default_piece_model()


@pytest.fixture(scope="module")
def variant(model, tmp_path_factory):
    def load_variant(suffix=b""):
        path = tmp_path_factory.mktemp("model") / DEFAULT_MODEL
        path.write_bytes(
            (Path(os.environ[TOKENIZER_DIR_ENV_VAR]) / DEFAULT_MODEL).read_bytes()
            + suffix
        )
        transducer = Transducer(read_piece_model(path))
        return lambda text: np.frombuffer(
            transducer.encode(text), "<i4"
        ).tolist(), SentencePieceProcessor(str(path))

    return load_variant


@pytest.mark.parametrize(
    "suffix",
    [
        b"",
        SQUEEZING,
        MODEL_WITH_CHARSMAP,
        MODEL_WITH_CHARSMAP + SQUEEZING + USER_DEFINED_PIECES_PROTO,
    ],
    ids=["plain", "tight", "map", "all"],
)
def test_bpe_encoding_matches_sentencepiece(variant, suffix):
    encode, reference = variant(suffix)

    @settings(max_examples=1000, deadline=None)
    @given(TEXTS)
    def assert_encodings_match(text):
        assert encode(text) == reference.encode(text)

    assert_encodings_match()


def test_all_pieces_and_repeated_characters_match_sentencepiece(model, variant):
    encode, reference = variant()
    texts = [a + b for a, b in zip(model.pieces, reversed(model.pieces), strict=True)]
    texts += [character * length for character in " =-.*a" for length in range(70)]
    assert list(map(encode, texts)) == reference.encode(texts)


def test_unigram_encoding_score_matches_sentencepiece(model, variant):
    encode, reference = variant(AS_UNIGRAM)
    for text in [*TextGenerator().words(300), "Internationalisation of 😀 strings"]:
        assert reference.decode(encode(text)) == text
        assert sum(model.scores[k] for k in encode(text)) == sum(
            model.scores[k] for k in reference.encode(text)
        )


def test_rejects_unsupported_model_type(variant):
    with pytest.raises(ValueError, match="word or character splitting"):
        variant(AS_WORDS)


def test_transducer_respects_memory_limits_and_is_freed_without_gc(model, monkeypatch):
    for name in ("_PATH_MEMORY", "_ARC_MEMORY"):
        monkeypatch.setattr(f"skypass.llm.transducer.{name}", 500_000)
    text = " ".join(map(str, range(60_000)))
    gc.disable()
    tracemalloc.start()
    try:
        transducer = Transducer(model)
        baseline_bytes = tracemalloc.get_traced_memory()[0]
        transducer.encode(text)
        assert tracemalloc.get_traced_memory()[0] - baseline_bytes < 3_000_000
        del transducer
        assert tracemalloc.get_traced_memory()[0] < baseline_bytes / 20
    finally:
        tracemalloc.stop()
        gc.enable()


def test_round_trip_of_edge_case_texts(spark, model, variant):
    texts = [
        None,
        "",
        " ",
        "  two  spaces ",
        "\n\0\t😀漢é",
        "a" * 200_000,
        TextGenerator().prose(30_000),
        "a▁b",
    ]
    encoded_df = encode_pieces(make_documents_df(spark, texts), model)
    expected_ids = [None, *variant()[1].encode(texts[1:])]
    expected_round_trip = [None, *[True] * 6, False]
    assert collect_by_doc_id(encoded_df, "piece_ids", "round_trip") == dict(
        enumerate(zip(expected_ids, expected_round_trip, strict=True))
    )
    assert collect_by_doc_id(decode_pieces(encoded_df, model), "text") == dict(
        enumerate([*texts[:-1], "a b"])
    )


def test_decode_handles_control_unknown_and_invalid_ids(spark, model):
    rows = [(0, [1, 272, 2]), (1, [272, 0, None, 10**6]), (2, [258])]
    encoded_df = spark.createDataFrame(rows, "doc_id int, piece_ids array<int>")
    assert collect_by_doc_id(decode_pieces(encoded_df, model), "text") == {
        0: "the",
        1: "the ⁇  ⁇  ⁇ ",
        2: "�",
    }


def test_encode_handles_duplicate_rows_null_ids_and_empty_input(spark, model):
    encoded_rows = (
        encode_pieces(with_ignored_rows(make_documents_df(spark, ["the"])), model)
        .select("doc_id", "piece_ids")
        .collect()
    )
    assert sorted(encoded_rows, key=str) == [(0, [272]), (0, [272]), (None, [272])]
    assert decode_pieces(
        encode_pieces(make_documents_df(spark, []), model), model
    ).isEmpty()


def test_sample_documents_match_sentencepiece(spark, sample_dir, variant):
    texts = collect_by_doc_id(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "text"
    )
    reference = variant()[1]
    expected = {
        doc_id: (reference.encode(text), True) for doc_id, text in texts.items()
    }
    assert (
        collect_by_doc_id(piece_encoding(spark, sample_dir), "piece_ids", "round_trip")
        == expected
    )
