"""Vectorized word splitting for batches of texts, using flat arrays."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_words(texts: pa.BinaryArray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace. Return the flattened words and the offsets that delimit each text's words."""
    parts = pc.ascii_split_whitespace(texts.view(pa.string()))
    words = parts.values.view(pa.binary())
    # Leading or trailing whitespace produces an empty part.
    is_word = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(is_word).dictionary_encode(),
        offsets_from_sizes(is_word)[parts.offsets.to_numpy()],
    )


def offsets_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums of ``sizes``, followed by the total."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(size)`` for each of ``sizes``."""
    offsets = offsets_from_sizes(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)
