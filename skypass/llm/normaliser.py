"""SentencePiece normalisation as a deterministic transducer: the model's character map, then its whitespace rules.

The model file stores the map as a double-array trie over UTF-8 (Aoe, 1989), which is converted here to tables of arcs
and outputs. The longest matching rule applies at each position, and unmatched characters are copied unchanged.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator
from functools import lru_cache

import numpy as np

from skypass.llm.piece_model import USER_DEFINED, PieceModel

ESCAPED_SPACE = "▁"

# Bit flags of a trie unit. The lowest byte holds its label, and the upper bits hold the offset to its children.
_IS_VALUE = 1 << 31
_HAS_VALUE = 1 << 8
_IS_FAR = 1 << 9

_REMEMBERED_REWRITES = 20_000
_REMEMBERED_LENGTH = 8


def make_splitter(delimiters: Collection[str]) -> Callable[[str], list[str]]:
    """Return a function that splits text on leftmost-longest delimiter matches, keeping them at odd indices."""
    pattern = "|".join(map(re.escape, sorted(delimiters, key=len, reverse=True)))
    return re.compile(f"({pattern})").split if delimiters else lambda text: [text]


def _build_char_class(characters: Collection[str]) -> str:
    """Build a regex character class matching any of the characters, with consecutive code points merged into ranges."""
    code_points = np.array(sorted(map(ord, characters)))
    runs = filter(
        len, np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    )
    ranges = "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)
    return f"[{ranges}]" if ranges else r"[^\s\S]"


class _CharacterMap:
    """Transducer for a precompiled character map. A state's id is the base index of its children in the trie."""

    def __init__(self, charsmap: bytes):
        n_bytes = int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap, "<u4", n_bytes // 4, 4).tolist()
        replacements = charsmap[4 + n_bytes :]
        states = [
            index ^ (unit >> 10 << (8 if unit & _IS_FAR else 0))
            for index, unit in enumerate(units)
        ]
        self._start = states[0]
        self._arcs = defaultdict(dict)
        self._outputs = {}
        for index, (unit, state) in enumerate(zip(units, states, strict=True)):
            if (label := unit & 0xFF) and not unit & _IS_VALUE:
                self._arcs[index ^ label][label] = state
                if unit & _HAS_VALUE:
                    offset = units[state] & ~_IS_VALUE
                    self._outputs[state] = replacements[
                        offset : replacements.index(0, offset)
                    ]

    def inputs(self) -> Iterator[str]:
        """Yield the input string of every replacement rule."""
        stack = [(self._start, b"")]
        while stack:
            state, prefix = stack.pop()
            if state in self._outputs:
                yield prefix.decode()
            stack += [
                (target, prefix + bytes([label]))
                for label, target in self._arcs[state].items()
            ]

    def rewrite(self, text: str) -> str:
        data, start, output = text.encode(), 0, []
        while start < len(data):
            state = self._start
            pos = start
            replacement = data[start : start + 1]
            end = start + 1
            while (
                pos < len(data)
                and (state := self._arcs[state].get(data[pos])) is not None
            ):
                pos += 1
                if state in self._outputs:
                    replacement, end = self._outputs[state], pos
            output.append(replacement)
            start = end
        return b"".join(output).decode()


def _make_char_mapper(charsmap: bytes) -> Callable[[str], str]:
    """Return a function that runs the transducer only on spans it could change. No rule crosses a span boundary."""
    transducer = _CharacterMap(charsmap)
    single_chars = set()
    continuation_chars = set()
    for rule in transducer.inputs():
        (continuation_chars if len(rule) > 1 else single_chars).update(rule[1:] or rule)
    cached_rewrite = lru_cache(_REMEMBERED_REWRITES)(transducer.rewrite)
    span_pattern = re.compile(
        f"(?s).{_build_char_class(continuation_chars)}++|{_build_char_class(single_chars)}"
    )

    def rewrite_match(match: re.Match) -> str:
        return (
            cached_rewrite
            if len(match[0]) <= _REMEMBERED_LENGTH
            else transducer.rewrite
        )(match[0])

    return lambda text: span_pattern.sub(rewrite_match, text)


class Normaliser:
    """Normalise text for lexicon lookup, with spaces for ``▁``. User-defined pieces skip the character map."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._map = (
            _make_char_mapper(model.character_map) if model.character_map else None
        )
        pieces = zip(model.pieces, model.kinds, strict=True)
        self._split_at_spared = make_splitter(
            [piece for piece, kind in pieces if kind == USER_DEFINED]
        )

    def __call__(self, text: str) -> str:
        prefix = " " if text and self._model.adds_prefix else ""
        if self._map:
            text = "".join(
                part if i % 2 else self._map(part)
                for i, part in enumerate(self._split_at_spared(text))
            )
        if not self._model.squeezes_spaces:
            return (prefix + text).replace(ESCAPED_SPACE, " ")
        return (
            (prefix + re.sub(" +", " ", text).lstrip(" "))
            .replace(ESCAPED_SPACE, " ")
            .rstrip(" ")
        )
