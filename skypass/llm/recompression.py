"""Longest common extension (LCE) queries on a run-length grammar built by recompression (Jeż, 2016).

Two steps alternate until one symbol remains. Block compression replaces each maximal run of a symbol with a new symbol.
Pair compression partitions the alphabet into left and right symbols, and replaces each adjacent left-right pair. Both
depend only on symbol values, so equal substrings are parsed identically except for a few symbols at their boundaries.
An LCE query therefore ascends the grammar while symbols match and descends to the first mismatch (I, 2017), in a number
of steps logarithmic in the match length. Rules are numbered rather than hashed, so results are exact.
"""

from itertools import cycle
from typing import NamedTuple

import numpy as np
import pandas as pd

FORWARDS, BACKWARDS = 1, -1


class _CompressionStep(NamedTuple):
    """One compression step: its input ``symbols`` and the ``bounds`` of the segments that each become one symbol."""

    symbols: np.ndarray
    bounds: np.ndarray
    of_blocks: bool

    def agree(self, positions: np.ndarray) -> np.ndarray:
        return self.symbols[positions[0]] == self.symbols[positions[1]]

    def first_child(self, parents: np.ndarray, direction: int) -> np.ndarray:
        return (
            self.bounds[parents]
            if direction == FORWARDS
            else self.bounds[parents + 1] - 1
        )

    def n_children(self, parents: np.ndarray) -> np.ndarray:
        return self.bounds[parents + 1] - self.bounds[parents]


def _select_random_pairs(symbols: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Randomly partition the alphabet and return a mask of the adjacent left-right pairs (about a quarter of all pairs)."""
    multiplier, offset = rng.integers(-(1 << 63), 1 << 63, 2)
    is_right = symbols * multiplier + offset < 0
    return ~is_right[:-1] & is_right[1:]


class Grammar:
    """Run-length grammar of a sequence of small non-negative integers, whose first and last values must be unique."""

    def __init__(self, sequence: np.ndarray):
        self._steps: list[_CompressionStep] = []
        symbols = sequence.astype(np.int32)
        n_symbols = int(sequence.max()) + 1
        rng = np.random.default_rng(0)
        step_kinds = cycle((True, False))
        while len(symbols) > 1:
            is_block_step = next(step_kinds)
            merge_mask = (
                symbols[:-1] == symbols[1:]
                if is_block_step
                else _select_random_pairs(symbols, rng)
            )
            if not merge_mask.any():
                continue
            bounds = np.flatnonzero(np.concatenate([[True], ~merge_mask, [True]]))
            self._steps.append(
                _CompressionStep(symbols, bounds.astype(np.int32), is_block_step)
            )

            sizes = np.diff(bounds)
            replaced = np.flatnonzero(sizes > 1)
            run_length_or_right = (
                sizes[replaced] if is_block_step else symbols[bounds[replaced] + 1]
            )
            symbols = symbols[bounds[:-1]]
            rule_ids, rules = pd.factorize(
                symbols[replaced].astype(np.int64) << 32 | run_length_or_right
            )
            symbols[replaced] = n_symbols + rule_ids
            n_symbols += len(rules)

    def extensions(
        self, first: np.ndarray, second: np.ndarray, direction: int
    ) -> np.ndarray:
        """Return the length of the longest common extension in ``direction`` for each pair of distinct positions."""
        positions = np.stack([first, second]).astype(np.int32)
        ascending, stack = np.arange(len(first)), []
        for step in self._steps:
            ascending = ascending[step.agree(positions[:, ascending])]
            if not len(ascending):
                break
            current = positions[:, ascending]
            parents = np.searchsorted(step.bounds, current, "right") - 1
            n_consumed = np.abs(current - step.first_child(parents, direction))
            n_remaining = step.n_children(parents) - n_consumed
            # Positions partway through a parent consume the rest of it first. If one parent ends sooner, that is a mismatch.
            is_inside = n_consumed.any(axis=0)
            can_ascend = ~is_inside | (n_remaining[0] == n_remaining[1])
            positions[:, ascending] = np.where(
                can_ascend,
                parents + direction * is_inside,
                current + direction * n_remaining.min(axis=0),
            )
            ascending = ascending[can_ascend]
            stack.append((step, ascending))

        for step, descending in reversed(stack):
            parents = positions[:, descending]
            children = step.first_child(parents, direction)
            n_shared = step.n_children(parents).min(axis=0) if step.of_blocks else 1
            positions[:, descending] = children + direction * n_shared * step.agree(
                children
            )
        return np.abs(positions[0] - first)
