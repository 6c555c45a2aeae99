"""Near-duplicate detection with SimHash (Charikar, 2002), using a pivot distance table to find candidate pairs.

A pivot is a fixed fingerprint, and each fingerprint's table row holds its Hamming distance to every pivot. By the
triangle inequality, no coordinate of two rows differs by more than the distance between their fingerprints. Candidate
pairs are pruned by their largest coordinate difference, and the remaining pairs are verified exactly.

The table also provides the blocking keys. Besides random pivots and the origin, it has one family of pivots for each
block of bits, which differ from the origin only within that block. Flipping a bit outside the block shifts a family's
coordinates by the same amount as the origin's. So with k differing bits, all but k families have the same coordinates
relative to the origin in both rows, and bucketing rows by each combination of that many families misses no matches.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skypass.llm.corpus import (
    map_texts,
    deduplicate_by_key,
    split_batch,
    exclude_documents,
)
from skypass.operators.components import connected_components
from skypass.operators.joins import lookup_join
from skypass.operators.partitioning import repartition_by_key
from skypass.sources.scratch import materialize

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
_SHINGLES_PER_COUNT = 65_535
_MEMBERS_PER_SLICE = 100_000


@dataclass(frozen=True)
class Pivots:
    """Fixed reference fingerprints: the origin, one family per block of bits, and a set of random pivots.

    More blocks produce more, smaller cells. Six suit a Hamming distance of 3 and tens of billions of fingerprints.
    """

    n_blocks: int = 6
    n_random: int = 31
    seed: int = 0

    @property
    def families(self) -> list[list[int]]:
        """The pivot table column indices of each family. Column 0 is the origin."""
        return [
            block.tolist()
            for block in np.array_split(
                np.arange(1, _FINGERPRINT_BITS + 1), self.n_blocks
            )
        ]

    @property
    def fingerprints(self) -> np.ndarray:
        """One pivot per table column. Each successive pivot in a family sets one more bit of its block."""
        family_pivots = [
            (1 << column) - (1 << family[0] - 1)
            for family in self.families
            for column in family
        ]
        random_pivots = np.random.default_rng(self.seed).integers(
            0, 1 << _FINGERPRINT_BITS, self.n_random, np.uint64
        )
        return np.concatenate([np.array([0, *family_pivots], np.uint64), random_pivots])


def _compute_fingerprint(text: bytes, shingle_words: int) -> tuple[int]:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words)))),
            strict=False,
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_COUNT):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_COUNT].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return (np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item(),)


def compute_simhash_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint``, the bitwise strict majority of the XXH64 hashes of the text's shingles.

    Only A-Z are lowercased. A text with too few words forms a single shingle; a null or blank text has fingerprint 0.
    """
    return map_texts(
        docs,
        partial(_compute_fingerprint, shingle_words=shingle_words),
        "fingerprint bigint",
    )


def _pivot_distances(pivots: Pivots) -> Column:
    """Return the distances used for cell assignment: from the fingerprint to the origin and to each family pivot."""
    blocking_pivots = pivots.fingerprints[: _FINGERPRINT_BITS + 1]
    distance_exprs = (
        f"tinyint(bit_count(fingerprint ^ {pivot}L))"
        for pivot in blocking_pivots.view(np.int64)
    )
    return F.expr(f"array({', '.join(distance_exprs)})")


def _assign_cells(
    pivot_table: DataFrame, pivots: Pivots, max_distance: int
) -> DataFrame:
    """Emit one row per fingerprint and combination of families, hashing their coordinates into the blocking key ``cell``."""
    relative_coords = (
        ", ".join(f"distances[{column}] - distances[0]" for column in family)
        for family in pivots.families
    )
    family_hashes = {
        f"family{index}": F.expr(f"xxhash64({index}, {coords})")
        for index, coords in enumerate(relative_coords)
    }
    cells = (
        F.xxhash64(*family_cols)
        for family_cols in combinations(family_hashes, pivots.n_blocks - max_distance)
    )
    return pivot_table.withColumns(family_hashes).select(
        "first_id", "fingerprint", F.explode(F.array(*cells)).alias("cell")
    )


def _build_candidate_groups(cells: DataFrame, tile_rows: int) -> DataFrame:
    """Collect groups of fingerprints to compare. Skewed cells are split into tiles, with one group per pair of tiles."""
    skewed_cells = (
        cells.groupBy("cell")
        .agg(F.ceil(F.count("*") / tile_rows).alias("n_tiles"))
        .where("n_tiles > 2")
    )
    cells = lookup_join(
        cells,
        materialize(skewed_cells, "crowded-cells"),
        ["cell"],
        salt=["fingerprint"],
        how="left",
    )
    tile = F.pmod(F.xxhash64("fingerprint"), F.col("n_tiles"))
    cells = cells.withColumn(
        "other",
        F.explode_outer(F.array_remove(F.expr("sequence(0, n_tiles - 1)"), tile)),
    )
    cells = cells.withColumn(
        "meeting", F.xxhash64("cell", F.least(tile, "other"), F.greatest(tile, "other"))
    )
    members = F.collect_list(F.struct("first_id", "fingerprint")).alias("members")
    return (
        repartition_by_key(cells, ["meeting"])
        .groupBy("meeting")
        .agg(members)
        .where("size(members) > 1")
        .select("members")
    )


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the components of ``a`` and ``b`` pairwise and return each node's root, the smallest node in its component."""
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _find_spanning_edges(
    candidate_groups: pa.ListArray, pivots: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Return at most one edge per fingerprint, preserving the connected components of the groups' near-duplicate pairs."""
    members = candidate_groups.flatten()
    sizes = candidate_groups.value_lengths().to_numpy()
    ids, first_indices, nodes = np.unique(
        members.field("first_id").to_numpy(), return_index=True, return_inverse=True
    )
    fingerprints = (
        members.field("fingerprint").to_numpy()[first_indices].view(np.uint64)
    )
    # A row of pivot distances is 12 times the size of its fingerprint, so recompute it here instead of shuffling it.
    distances = np.stack(
        [np.bitwise_count(fingerprints ^ pivot) for pivot in pivots], axis=1
    ).astype(np.int8)

    roots = np.arange(len(ids))
    positions = np.arange(len(nodes))
    group_ends = np.repeat(np.cumsum(sizes), sizes)
    for offset in range(1, sizes.max()):
        positions = positions[positions + offset < group_ends[positions]]
        pairs = np.stack([nodes[positions], nodes[positions + offset]])
        pairs = pairs[:, roots[pairs[0]] != roots[pairs[1]]]
        pairs = pairs[
            :,
            np.abs(distances[pairs[0]] - distances[pairs[1]]).max(axis=1)
            <= max_distance,
        ]
        pairs = pairs[
            :,
            np.bitwise_count(fingerprints[pairs[0]] ^ fingerprints[pairs[1]])
            <= max_distance,
        ]
        roots = _union_components(roots, *pairs)
    is_non_root = ids[roots] != ids
    return pa.record_batch(
        [ids[is_non_root], ids[roots][is_non_root]], names=["a", "b"]
    )


def _build_edges(
    pivot_table: DataFrame, pivots: Pivots, max_distance: int, tile_rows: int
) -> DataFrame:
    pivot_fingerprints = pivots.fingerprints

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch(
                batch, batch["members"].value_lengths().to_numpy(), _MEMBERS_PER_SLICE
            ):
                yield _find_spanning_edges(
                    chunk["members"], pivot_fingerprints, max_distance
                )

    # The edges a task emits depend on its row order, so materialize them before any downstream shuffle.
    candidate_groups = _build_candidate_groups(
        _assign_cells(pivot_table, pivots, max_distance), tile_rows
    )
    return materialize(
        candidate_groups.mapInArrow(find_edges, "a bigint, b bigint"), "simhash-links"
    )


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 3,
    pivots: Pivots | None = None,
    tile_rows: int = 512,
) -> DataFrame:
    """Add ``component_id``: the smallest ``doc_id`` reachable via edges of Hamming distance at most ``max_distance``.

    Identical fingerprints are deduplicated before comparison. ``fingerprints`` is scanned several times.
    """
    pivots = pivots or Pivots(n_blocks=max_distance + 3)
    if not 0 <= max_distance < pivots.n_blocks <= _FINGERPRINT_BITS:
        raise ValueError(
            "the pivots need more blocks than bits may differ, and at most one block per bit"
        )
    distinct = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("n_docs")
    )
    pivot_table = materialize(
        distinct.withColumn("distances", _pivot_distances(pivots)), "pivot-table"
    )

    roots = connected_components(
        _build_edges(pivot_table, pivots, max_distance, tile_rows), "a", "b"
    )
    duplicates = pivot_table.join(
        roots, F.col("first_id") == F.col("node"), "left"
    ).where("n_docs > 1 OR root IS NOT NULL")
    duplicates = materialize(
        duplicates.select("fingerprint", F.coalesce("root", "first_id").alias("root")),
        "simhash-groups",
    )
    grouped = lookup_join(
        fingerprints, duplicates, ["fingerprint"], salt=["doc_id"], how="left"
    )
    return grouped.select(
        "doc_id", "fingerprint", F.coalesce("root", "doc_id").alias("component_id")
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each document.

    Null, empty and blank texts have fingerprint 0 and so form one group. Texts are never truncated. Rows with a null
    id are dropped, duplicate ids count once, extra columns are ignored, and empty input produces empty output.
    """
    fingerprints = materialize(
        compute_simhash_fingerprints(deduplicate_by_key(docs), shingle_words),
        "fingerprints",
    )
    return group_fingerprints(fingerprints, max_distance)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the smallest id in each group from :func:`find_near_duplicate_groups`, with all columns."""
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    return exclude_documents(
        deduplicate_by_key(docs), groups.where("doc_id != component_id")
    )
