"""Tests for packing: subset sums against brute force, token IDs against ``tokenizers``, and sequence round trips."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skypass.llm import tokens as tokens_module
from skypass.llm.bin_slack import solve_subset_sum, pack_windows
from skypass.llm.packing import assemble_sequences, pack_pieces, plan_packing
from skypass.llm.pieces import resolve_tokenizer_path
from skypass.llm.queries import sequence_packing
from skypass.llm.tokens import tokenize_documents
from tests.llm.corpora import (
    TextGenerator,
    collect_by_doc_id,
    make_documents_df,
    with_ignored_rows,
    write_corpus,
)

BY_WORD = "word_bpe_49k.json"
BY_BYTE = "byte_bpe_50k.json"
FRAGMENTS = [
    *"aZ'sΣİ1.<é😀 \t\n\x0b\x1c\x85\0",
    "\N{COMBINING ACUTE ACCENT}",
    "\N{NO-BREAK SPACE}",
    "<|endoftext|>",
]


def reference_token_ids(tokenizer_name, texts, end_id=2):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


def sum_contiguous_lengths(pieces, group_col, start_col):
    """Return the total piece length per group, asserting that each group's pieces are contiguous from 0."""
    spans = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[start_col]):
        spans[piece[group_col]].append((piece[start_col], piece.length))
    for group_spans in spans.values():
        starts, lengths = zip(*group_spans, strict=True)
        assert starts == (0, *accumulate(lengths[:-1])) and min(lengths) > 0
    return {key: sum(group_spans[-1]) for key, group_spans in spans.items()}


def assert_well_packed(pieces, sizes, capacity, max_slack):
    assert sum_contiguous_lengths(pieces, "doc_id", "start") == sizes
    sequence_lengths = sum_contiguous_lengths(pieces, "sequence_id", "offset")
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    assert all(
        sequence_lengths[sequence_id] >= capacity - max_slack
        for sequence_id in range(len(sequence_lengths) - 1)
    )


@given(
    st.dictionaries(st.integers(1, 30), st.integers(0, 6), max_size=4),
    st.integers(0, 70),
)
def test_subset_sum_is_optimal(histogram, capacity):
    subset = solve_subset_sum(histogram.items(), capacity)
    sums = (
        np.dot(counts, list(histogram))
        for counts in product(*(range(n + 1) for n in histogram.values()))
    )
    assert subset <= Counter(histogram) and sum(subset.elements()) == max(
        total for total in sums if total <= capacity
    )


def test_finds_exact_fits_that_greedy_packing_misses():
    patterns = list(pack_windows({45: 10**12, 35: 10**12, 20: 10**12}, 100, 0))
    assert patterns == [({45: 1, 35: 1, 20: 1}, 10**12)]


def test_packing_pattern_count_does_not_grow_with_corpus_size():
    rng = random.Random(4)
    histogram = {length: rng.randrange(10**12) // length for length in range(1, 1025)}
    patterns = list(pack_windows(histogram, 1024, 1024))
    packed = sum(
        (
            Counter({n: k * n_windows for n, k in counts.items()})
            for counts, n_windows in patterns
        ),
        Counter(),
    )
    assert packed == histogram and len(patterns) < 3 * 1024


@pytest.mark.parametrize("share_of_copies", [0, 0.9])
def test_plans_are_tight_and_independent_of_partitioning(
    unfriendly_session, share_of_copies
):
    rng = random.Random(5)
    sizes = {
        k: 130 if rng.random() < share_of_copies else 1 + int(rng.lognormvariate(4, 1))
        for k in range(3000)
    }
    sizes_df = unfriendly_session.createDataFrame(
        [*sizes.items(), (-1, 0), (-2, None)], "doc_id bigint, n_tokens bigint"
    )
    pieces = plan_packing(sizes_df, 256, 2).collect()
    assert_well_packed(pieces, sizes, 256, 2)
    assert sorted(plan_packing(sizes_df.repartition(5), 256, 2).collect()) == sorted(
        pieces
    )
    n_extra_splits = len(pieces) - sum(-(-size // 256) for size in sizes.values())
    assert n_extra_splits > 500 if share_of_copies else n_extra_splits < 10


def test_per_word_encoding_matches_whole_text_despite_cache_eviction(monkeypatch):
    monkeypatch.setattr(tokens_module, "_MEMORY_BYTES", 20_000)
    encoder = tokens_module._CachingEncoder(
        resolve_tokenizer_path(BY_WORD).read_text(), "<u2"
    )

    @settings(max_examples=500, deadline=None)
    @given(
        st.lists(
            st.text(max_size=20) | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_encodings_match(texts):
        array = pa.array([text.encode() for text in ["skipped", *texts]]).slice(1)
        assert encoder.by_word(array) == encoder.whole(array)

    assert_encodings_match()


@pytest.mark.parametrize(("name", "end_id"), [(BY_WORD, 2), (BY_BYTE, 70_000)])
def test_edge_case_documents_round_trip_through_sequences(spark, name, end_id):
    generator = TextGenerator()
    texts = [
        None,
        "",
        " \n",
        generator.prose(8000),
        "x" * 20_000,
        *(generator.prose(k % 9) for k in range(60)),
        *["ka"] * 9,
    ]
    docs = with_ignored_rows(make_documents_df(spark, texts))
    tokens = tokenize_documents(
        docs, resolve_tokenizer_path(name), end_id, by_word=name == BY_WORD
    )
    pieces_by_doc = defaultdict(dict)
    for row in assemble_sequences(pack_pieces(tokens, 500), 500, pad_id=7).collect():
        n_ids = sum(piece.length for piece in row.pieces)
        assert row.input_ids[n_ids:] == (
            [] if n_ids.bit_count() == 1 else [7] * (500 - n_ids)
        )
        for piece in row.pieces:
            pieces_by_doc[piece.doc_id][piece.start] = row.input_ids[
                piece.offset : piece.offset + piece.length
            ]
    rebuilt = [
        [n for _, ids in sorted(pieces_by_doc[doc_id].items()) for n in ids]
        for doc_id in range(len(pieces_by_doc))
    ]
    assert rebuilt == reference_token_ids(name, texts, end_id)


def test_power_of_two_length_sequence_is_not_padded(spark):
    tokens = tokenize_documents(
        make_documents_df(spark, [""] * 4), resolve_tokenizer_path(BY_WORD), end_id=2
    )
    assert assemble_sequences(pack_pieces(tokens)).first().input_ids == [2] * 4


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="word by word"):
        tokenize_documents(
            make_documents_df(spark, []),
            resolve_tokenizer_path(BY_BYTE),
            end_id=2,
            by_word=True,
        )


def test_sample_documents_are_well_packed_with_correct_checksums(spark, sample_dir):
    texts = collect_by_doc_id(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "text"
    )
    ids_by_doc = dict(
        zip(texts, reference_token_ids(BY_WORD, texts.values()), strict=True)
    )
    pieces = sequence_packing(spark, sample_dir).collect()
    assert_well_packed(
        pieces,
        {doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()},
        4096,
        8,
    )
    for piece in pieces:
        token_ids = np.array(ids_by_doc[piece.doc_id], "<u4")
        assert (piece.doc_tokens, piece.ids_crc32) == (
            len(token_ids),
            zlib.crc32(token_ids[piece.start :][: piece.length]),
        )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert sequence_packing(spark, write_corpus(tmp_path)).isEmpty()
