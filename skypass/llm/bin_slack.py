"""Minimum bin slack packing (Gupta and Ho, 1999; Fleszar and Hindi, 2002) on a histogram of item lengths.

Each window takes the longest remaining item plus the multiset of remaining lengths that minimizes slack. The pattern
is repeated until one of its lengths has too few items left, by which point more than half of that length's items are
used. The number of patterns, like the histogram size, is therefore bounded by the capacity rather than the corpus size.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple


class PackingPattern(NamedTuple):
    """A pattern shared by ``n_windows`` windows. ``counts`` maps each item length to its count per window."""

    counts: Counter
    n_windows: int


def solve_subset_sum(
    length_counts: Iterable[tuple[int, int]], capacity: int
) -> Counter:
    """Return the item counts by length that best fill ``capacity`` without exceeding it, given (length, count) pairs.

    Uses bitset dynamic programming, where bit s is set if some subset sums to s. Items of each length are added in
    chunks of 1, 2, 4 and so on (binary splitting). The search stops at the first exact fit, and ties go to the subset
    whose lengths come earliest in the input.
    """
    sums = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, count in length_counts:
        count = min(count, capacity // length)
        chunk_size = 1
        while chunk_size := min(chunk_size, count):
            steps.append((sums, length, chunk_size))
            sums |= sums << length * chunk_size & capacity_mask
            count = count - chunk_size
            chunk_size = 2 * chunk_size
        if sums >> capacity:
            break

    selected, total = Counter(), sums.bit_length() - 1
    for prev_sums, length, chunk_size in reversed(steps):
        if not prev_sums >> total & 1:
            selected[length] += chunk_size
            total -= length * chunk_size
    return selected


def pack_windows(
    histogram: Mapping[int, int], capacity: int, max_slack: int
) -> Iterator[PackingPattern]:
    """Yield packing patterns for a length histogram, skipping items that cannot be packed within ``max_slack``."""
    remaining = Counter(histogram)
    lengths = sorted(+remaining)
    while lengths:
        longest = lengths[-1]
        candidates = reversed(lengths[: bisect_right(lengths, capacity - longest)])
        counts = solve_subset_sum(
            ((n, remaining[n] - (n == longest)) for n in candidates), capacity - longest
        )
        counts[longest] += 1
        if (
            capacity - sum(length * count for length, count in counts.items())
            > max_slack
        ):
            # Remaining counts only decrease, so no later pattern can pack this length with less slack.
            lengths.pop()
            continue
        n_windows = min(remaining[length] // count for length, count in counts.items())
        yield PackingPattern(counts, n_windows)
        for length, count in counts.items():
            remaining[length] -= count * n_windows
            if not remaining[length]:
                del lengths[bisect_right(lengths, length) - 1]
