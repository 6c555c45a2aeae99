"""A SentencePiece model as a weighted finite-state transducer from characters to piece ids.

Three transducers are lazily composed with each input, and the encoding is the shortest path in the tropical semiring:

- The *normaliser* (:mod:`skypass.llm.normaliser`) is deterministic. It applies the model's character map and spacing.
- The *lexicon* is a trie of the pieces that emits a piece's id on returning to its root. An out-of-vocabulary character
  takes a fallback arc, which emits its UTF-8 bytes.
- The *grammar* weights each piece given the previous one. For a unigram model the weight is the negated score. A BPE
  model's scores are merge ranks, which cannot be summed; but a sequence is the BPE encoding if and only if each
  adjacent pair is the encoding of its own text (Berglund and van der Merwe, 2023). Other pairs have infinite weight.
"""

import math
import re
import struct
import sys
from collections.abc import Callable, Iterator
from functools import partial

from skypass.llm.normaliser import ESCAPED_SPACE, Normaliser, make_splitter
from skypass.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)

_UNKNOWN_SURFACE = " ⁇ "
_FALLBACK_PENALTY = 10.0

# Sentinels: the label of a fallback arc and of the grammar's start state, and the trie key for a node's piece id.
_NO_PIECE = -1
_OUTPUT = ""

# Segmentation rules, finest first: a regex for the character pairs to split, mapped to the regex for a segment. Text is
# split before a run of spaces; the finest rule also splits after a newline and between a Latin letter and punctuation.
_SEGMENT_PATTERNS = {
    r"(?s)[^ ] |\n.|[A-Za-zÀ-ɏ][.,;:!?]": r" *+[A-Za-zÀ-ɏ]++(?=[ .,;:!?])| *+[^ \n]*+\n?",
    "[^ ] ": " *+[^ ]*+",
    "(?!)": "(?s).+",
}

# Per-task memory budgets for the path and grammar arc caches, and Python's overhead per entry, in bytes.
_PATH_MEMORY, _BYTES_PER_PATH = 72_000_000, 120
_ARC_MEMORY, _BYTES_PER_ARC = 20_000_000, 40
_SEGMENT_BATCH_SIZE = 10_000


class _LazyDict(dict):
    """A dict that computes and caches each value on first access."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key):
        value = self[key] = self._compute(key)
        return value


def _trace_bpe_merges(
    scores: dict[str, float], piece: str
) -> list[tuple[str, str, float]] | None:
    """Return the first and last symbol before each of a piece's merges, with its score; None if BPE cannot build it."""
    symbols, steps = list(piece), []
    while len(symbols) > 1:
        merge_scores = [
            scores.get(a + b, -math.inf)
            for a, b in zip(symbols, symbols[1:], strict=False)
        ]
        if (best_score := max(merge_scores)) == -math.inf:
            return None
        steps.append((symbols[0], symbols[-1], best_score))
        index = merge_scores.index(best_score)
        symbols[index : index + 2] = [sys.intern(symbols[index] + symbols[index + 1])]
    return [*steps, (piece, piece, -math.inf)]


class _BigramGrammar:
    """Transition weights between consecutive pieces."""

    def __init__(self, model: PieceModel, texts: dict[int, str]):
        self._model, self._texts = model, texts
        self._scores = {
            text: model.scores[piece_id] for piece_id, text in texts.items()
        }
        self._histories = _LazyDict(partial(_trace_bpe_merges, self._scores))
        self.n_arcs = 0

    def weight(self, previous: int, piece: int) -> float:
        self.n_arcs += 1
        if not self._model.is_bpe:
            return -self._model.scores[piece]
        return (
            0.0
            if self._allows(self._texts.get(previous), self._texts[piece])
            else math.inf
        )

    def _allows(self, left: str | None, right: str) -> bool:
        """Replay both pieces' merges, by best score and then leftmost, and check that none crosses their boundary."""
        if (right_steps := self._histories[right]) is None or left is None:
            return right_steps is not None
        left_steps, i, j = self._histories[left], 0, 0
        while True:
            (_, last, left_score), (first, _, right_score) = (
                left_steps[i],
                right_steps[j],
            )
            boundary_score = self._scores.get(last + first, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)


def get_piece_bytes(model: PieceModel) -> list[bytes]:
    """Return the UTF-8 bytes that each piece id decodes to (the inverse of the lexicon)."""

    def decode_piece(piece: str, kind: int) -> bytes:
        if kind == BYTE:
            return bytes.fromhex(piece[3:-1])
        return (
            {UNKNOWN: _UNKNOWN_SURFACE, CONTROL: ""}
            .get(kind, piece.replace(ESCAPED_SPACE, " "))
            .encode()
        )

    return list(map(decode_piece, model.pieces, model.kinds))


class _Lattice:
    """The lexicon composed with the grammar, with arcs built on demand."""

    def __init__(self, model: PieceModel):
        surfaces = list(zip(get_piece_bytes(model), model.kinds, strict=True))
        self.texts = {
            piece_id: text.decode()
            for piece_id, (text, kind) in enumerate(surfaces)
            if kind == NORMAL
        }
        self._byte_ids = {
            text[0]: piece_id
            for piece_id, (text, kind) in enumerate(surfaces)
            if kind == BYTE
        }
        self._unknown_id = model.kinds.index(UNKNOWN)
        self._fallback_weight = _FALLBACK_PENALTY - min(
            model.scores[piece_id] for piece_id in self.texts
        )

        self._lexicon = {}
        for piece_id, text in self.texts.items():
            node = self._lexicon
            for character in text:
                node = node.setdefault(character, {})
            node[_OUTPUT] = piece_id

        self._grammar = grammar = _BigramGrammar(model, self.texts)
        self._arcs = _LazyDict(
            lambda previous: _LazyDict(partial(grammar.weight, previous))
        )
        self.path_bytes = 0

    def _fallback(self, character: str) -> list[int]:
        if self._byte_ids:
            return [self._byte_ids[byte] for byte in character.encode()]
        return [self._unknown_id]

    def shortest_path(self, segment: str) -> bytes:
        """Return the output of the minimum-weight path as packed 32-bit ids. States are visited in input order.

        One state per position is enough: unigram weights ignore the previous piece, and a prefix has one BPE encoding.
        """
        if self._grammar.n_arcs * _BYTES_PER_ARC > _ARC_MEMORY:
            self._arcs.clear()
            self._grammar.n_arcs = 0
        length = len(segment)
        root = self._lexicon
        grammar = self._arcs
        costs = [0.0] + [math.inf] * length
        labels = [_NO_PIECE] * (length + 1)
        backpointers = [0] * (length + 1)
        for start in range(length):
            prefix_cost = costs[start]
            weights = grammar[labels[start]]
            end = start + 1
            node = root.get(segment[start])
            if (
                node is None or _OUTPUT not in node
            ) and prefix_cost + self._fallback_weight < costs[end]:
                costs[end], labels[end], backpointers[end] = (
                    prefix_cost + self._fallback_weight,
                    _NO_PIECE,
                    start,
                )
            while node is not None:
                if (piece := node.get(_OUTPUT)) is not None and (
                    cost := prefix_cost + weights[piece]
                ) < costs[end]:
                    costs[end], labels[end], backpointers[end] = cost, piece, start
                if end == length:
                    break
                node = node.get(segment[end])
                end += 1

        output, end = [], length
        while end:
            output += (
                self._fallback(segment[end - 1])[::-1]
                if labels[end] == _NO_PIECE
                else (labels[end],)
            )
            end = backpointers[end]
        self.path_bytes += _BYTES_PER_PATH + length + 4 * len(output)
        return struct.pack(f"<{len(output)}i", *reversed(output))


class Transducer:
    """The compiled transducer for one model. It has no reference cycles, so it is freed when a task ends."""

    def __init__(self, model: PieceModel):
        self._normalise = Normaliser(model)
        self._lattice = _Lattice(model)
        self._paths = _LazyDict(self._lattice.shortest_path)

        # Every path returns to the lexicon's root at a boundary that no piece spans, so the segments are independent.
        texts = self._lattice.texts.values()
        boundary = next(
            pattern
            for pattern in _SEGMENT_PATTERNS
            if not any(map(re.compile(pattern).search, texts))
        )
        self._segments = re.compile(_SEGMENT_PATTERNS[boundary]).findall

        # A user-defined piece is an arc that every path must take, so it is also a segment boundary.
        pieces = enumerate(zip(model.pieces, model.kinds, strict=True))
        self._fixed_ids = {
            text.replace(ESCAPED_SPACE, " "): k
            for k, (text, kind) in pieces
            if kind == USER_DEFINED
        }
        self._split_at_fixed = make_splitter(self._fixed_ids)

    def _encode_free(self, text: str) -> Iterator[bytes]:
        segments = self._segments(text)
        for start in range(0, len(segments), _SEGMENT_BATCH_SIZE):
            if self._lattice.path_bytes > _PATH_MEMORY:
                self._paths.clear()
                self._lattice.path_bytes = 0
            yield b"".join(
                map(
                    self._paths.__getitem__,
                    segments[start : start + _SEGMENT_BATCH_SIZE],
                )
            )

    def encode(self, text: str) -> bytes:
        """Encode a text as piece ids, packed as little-endian 32-bit integers."""
        output = []
        for index, part in enumerate(self._split_at_fixed(self._normalise(text))):
            output += (
                [struct.pack("<i", self._fixed_ids[part])]
                if index % 2
                else self._encode_free(part)
            )
        return b"".join(output)
