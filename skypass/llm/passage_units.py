"""Split texts into normalised, hashed spans: lines, paragraphs and groups of sliding word windows.

Word comparison ignores case and whitespace. A *window* is a fixed number of consecutive words. Its *anchor* is its
minimizer: the lowest hash of any half-window it contains (winnowing; Schleimer, Wilkerson and Aiken, 2003). Consecutive
windows that share an anchor form a *stretch*. Identical windows have the same anchor regardless of position, and a text
has only about one stretch per quarter of a window length.
"""

import numpy as np
import pyarrow as pa
import xxhash

from skypass.llm.words import concat_ranges, offsets_from_sizes, split_words

# Minimum number of line feeds that separate two units.
LINE_FEEDS_BY_UNIT = {"line": 1, "paragraph": 2}

# A span covers the word range [first, until) of a text, which corresponds to the character range [start, end).
SPAN_SCHEMA = "doc_id bigint, first int, until int, start int, end int, digest binary, anchor bigint"

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def _rolling_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a position-independent hash for each sliding window of ``width`` words."""
    factors = _HASH_MULTIPLIER, pow(_HASH_MULTIPLIER, -1, 1 << 64)
    powers, inverses = (
        np.cumprod(np.full(len(word_hashes), factor, np.uint64)) for factor in factors
    )
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(word_hashes * powers)]
    )
    return (prefix_sums[width:] - prefix_sums[:-width]) * inverses[
        : len(prefix_sums) - width
    ]


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of ``width`` values, comparing only the upper 32 bits."""
    minima = values >> 32 << 32 | np.arange(len(values), dtype=np.uint64)
    covered = 1
    while step := min(covered, width - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & 0xFFFFFFFF).astype(np.int64)


class HashedWords:
    """Word hashes and offsets for a batch of ``doc_id`` and UTF-8 ``text``, indexed across the whole batch."""

    def __init__(self, docs: pa.RecordBatch):
        words, self.offsets = split_words(docs["text"])
        normalised = (
            word.decode(errors="replace").casefold().encode()
            for word in words.dictionary.to_pylist()
        )
        self._hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, normalised), "<u8")[
            words.indices.to_numpy()
        ]
        self._doc_ids, self._owners = docs["doc_id"], np.repeat(
            np.arange(len(docs)), np.diff(self.offsets)
        )

        texts = docs["text"].to_pylist()
        data = np.frombuffer(b"\n\n".join([b"", *texts, b""]), np.uint8)
        starts, ends = (np.flatnonzero(np.diff(_IS_SPACE[data])) + 1).reshape(-1, 2).T
        self._line_feeds_before = np.diff(
            np.searchsorted(np.flatnonzero(data == ord("\n")), starts), prepend=0
        )

        continuation_bytes = np.flatnonzero(data >> 6 == 0b10)
        text_starts = offsets_from_sizes([len(text) + 2 for text in texts])[:-1] + 2
        starts, ends, text_starts = (
            pos - np.searchsorted(continuation_bytes, pos)
            for pos in (starts, ends, text_starts)
        )
        self._starts, self._ends = (
            starts - text_starts[self._owners],
            ends - text_starts[self._owners],
        )

    def _spans(
        self, first: np.ndarray, until: np.ndarray, anchors: pa.Array
    ) -> pa.RecordBatch:
        hashes = memoryview(self._hashes)
        doc_indices = self._owners[first]
        digests = [
            xxhash.xxh3_128_digest(hashes[a:b])
            for a, b in zip(first.tolist(), until.tolist(), strict=True)
        ]
        doc_offsets = self.offsets[doc_indices]
        bounds = {"first": first - doc_offsets, "until": until - doc_offsets}
        bounds |= {"start": self._starts[first], "end": self._ends[until - 1]}
        return pa.record_batch(
            {"doc_id": self._doc_ids.take(doc_indices)}
            | {name: values.astype(np.int32) for name, values in bounds.items()}
            | {"digest": pa.array(digests, pa.binary()), "anchor": anchors}
        )

    def units(self, unit: str) -> pa.RecordBatch:
        """Return the spans of all non-blank lines or paragraphs, with null anchors."""
        bounds = np.append(
            np.flatnonzero(self._line_feeds_before >= LINE_FEEDS_BY_UNIT[unit]),
            len(self._hashes),
        )
        return self._spans(
            bounds[:-1], bounds[1:], pa.nulls(len(bounds) - 1, pa.int64())
        )

    def stretches(self, window_words: int) -> pa.RecordBatch:
        """Return the spans of all stretches. Every window belongs to exactly one stretch."""
        window_starts = np.flatnonzero(
            np.arange(len(self._hashes)) + window_words
            <= self.offsets[1:][self._owners]
        )
        if not len(window_starts):
            return self._spans(window_starts, window_starts, pa.array([], pa.int64()))
        half_width = (window_words + 1) // 2
        half_hashes = _rolling_hashes(self._hashes, half_width)
        anchor_positions = _sliding_argmin(half_hashes, window_words - half_width + 1)[
            window_starts
        ]
        bounds = np.flatnonzero(np.diff(anchor_positions, prepend=-1, append=-1))
        anchors = pa.array(half_hashes[anchor_positions[bounds[:-1]]].view(np.int64))
        return self._spans(
            window_starts[bounds[:-1]],
            window_starts[bounds[1:] - 1] + window_words,
            anchors,
        )

    def windows(
        self, doc_indices: np.ndarray, stretches: pa.StructArray, window_words: int
    ) -> pa.RecordBatch:
        """Expand stretches into window spans. ``doc_indices`` holds the batch row index of each stretch's text."""
        first, until, anchors = (
            stretches.field(name).to_numpy() for name in ("first", "until", "anchor")
        )
        counts = until - first - window_words + 1
        first = np.repeat(first + self.offsets[doc_indices], counts) + concat_ranges(
            counts
        )
        return self._spans(
            first, first + window_words, pa.array(np.repeat(anchors, counts))
        )
