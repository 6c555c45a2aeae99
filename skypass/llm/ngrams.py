"""Tokenise texts and hash their n-grams to 64-bit keys, so that no vocabulary is needed to encode a text.

A token is a case-sensitive run of letters and digits or a run of other visible characters. Its key is a hash whose
lowest bits encode its word shape, the only feature a model has for an out-of-vocabulary token. A token in a long run
of repeats is keyed only by the length of the run so far, since a model with a short context would otherwise assign
high probability to a thousand repeats of a common word.
"""

import re
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pandas as pd
import xxhash

MAX_ORDER = 4

# The lowest bits of a key encode its kind: a special marker, one of six word shapes, or a multi-token n-gram.
KIND_BITS = 3
KIND_MASK = (1 << KIND_BITS) - 1
MARK, SHAPES, SEVERAL_TOKENS = 0, range(1, 7), 7

# Reserved keys, which are not hashes. A shape id also serves as its own key.
EMPTY, START, END, *_REPEAT_LENGTHS = (i << KIND_BITS for i in range(11))

# Outcomes a model can predict besides its vocabulary: a word shape, a repeat length, or the end marker.
N_FIXED_OUTCOMES = len(SHAPES) + len(_REPEAT_LENGTHS) + 1

# The shifts and multipliers of the SplitMix64 mixing function (Steele, Lea and Flood, 2014).
_HASH_MIX_STEPS = (30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)

_TOKEN_PATTERN = re.compile(r"\w+|[^\w\s]+")
_SHAPE_PREDICATES = str.islower, str.istitle, str.isupper, str.isdigit, str.isalnum

# Tokens count as repeating once this many in a row each equal the token two positions earlier.
_MIN_REPEATS = 4


def _classify_shape(token: str) -> int:
    for shape, predicate in zip(SHAPES, _SHAPE_PREDICATES, strict=False):
        if predicate(token):
            return shape
    return SHAPES[-1]


def _tokenize(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct tokens, every token's index into them, and the token count of each text."""
    tokenized = [
        _TOKEN_PATTERN.findall(text.decode(errors="replace").replace("\0", "�"))
        for text in texts
    ]
    lengths = np.fromiter(map(len, tokenized), np.int64, len(tokenized))
    codes, unique_tokens = pd.factorize(
        np.fromiter(chain.from_iterable(tokenized), object, lengths.sum())
    )
    return unique_tokens, codes, lengths


def compute_token_keys(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token keys of all texts and the token count of each text."""
    unique_tokens, codes, lengths = _tokenize(texts)
    keys = [
        xxhash.xxh3_64_intdigest(token.encode()) & ~KIND_MASK | _classify_shape(token)
        for token in unique_tokens
    ]
    keys = np.array(keys, np.uint64).view(np.int64)[codes]

    positions = np.arange(len(codes))
    matches_two_back = (codes == np.roll(codes, 2)) & (
        positions - np.repeat(np.cumsum(lengths) - lengths, lengths) >= 2
    )
    run_lengths = positions - np.maximum.accumulate(
        np.where(matches_two_back, 0, positions)
    )
    is_repeating = run_lengths >= _MIN_REPEATS
    length_buckets = np.log2(run_lengths[is_repeating] // _MIN_REPEATS).astype(np.int64)
    keys[is_repeating] = np.take(_REPEAT_LENGTHS, length_buckets, mode="clip")
    return keys, lengths


def build_ngram_tokens(
    keys: np.ndarray, lengths: np.ndarray, order: int
) -> list[np.ndarray]:
    """Return one array of token keys per n-gram position, from the last token back to the first.

    Each text has an initial n-gram of start markers, one n-gram ending in each token, and one ending in the end marker.
    """
    padding = order + 1
    ends = np.cumsum(lengths + padding)
    padded = np.full(ends[-1], START, np.int64)
    padded[
        np.arange(len(keys))
        + np.repeat(np.arange(len(lengths)) * padding + order, lengths)
    ] = keys
    padded[ends - 1] = END
    cross_text_indices = (ends - lengths - padding)[:, None] + np.arange(order - 1)
    return [
        np.delete(np.roll(padded, lag), cross_text_indices.ravel())
        for lag in range(order)
    ]


def _mix_hash(state: np.ndarray) -> np.ndarray:
    for shift, multiplier in _HASH_MIX_STEPS:
        state = (state ^ state >> shift) * np.uint64(multiplier)
    return state


def compute_ngram_keys(tokens: Sequence[np.ndarray]) -> np.ndarray:
    """Hash each n-gram from :func:`build_ngram_tokens` to a key. A unigram's key is its token key."""
    if len(tokens) == 1:
        return tokens[0]
    state = np.full(len(tokens[0]), len(tokens), np.uint64)
    for column in tokens:
        state = _mix_hash(state + column.view(np.uint64))
    return state.view(np.int64) | SEVERAL_TOKENS
