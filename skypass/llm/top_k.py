"""Exact top-k search by inner product, with pivot-table elimination (LAESA: Micó, Oncina and Vidal, 1994).

Each vector's Euclidean distances to a few dozen pivots are computed once. The largest difference between a query's and
a candidate's distances is a lower bound on their own distance, and since 2 q·x = |q|² + |x|² - |q - x|², it gives an
upper bound on their score. Candidates are scored in descending order of bound, until the next bound is below the k-th
best score.

Candidates are grouped into blocks by their nearest pivot. A query first searches one block of its own pivot to get a
score threshold. A block's distance ranges bound all of its scores at once, so the query is then shuffled only to the
blocks that could reach the threshold, and each block returns at most k rows per query.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skypass.functions.scalars import is_finite
from skypass.llm.corpus import collect_hash_sample, deduplicate_by_key
from skypass.operators.joins import salt_skewed_keys, lookup_join
from skypass.operators.partitioning import default_partitions
from skypass.sources.scratch import materialize

_PIVOT_TABLE_SCHEMA = "vec_id bigint, vector array<bigint>, distances array<double>, square double, pivot bigint"
_HITS_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
_INT64_INFO = np.iinfo(np.int64)
_MAX_TASKS = 200_000

# Bounds are raised by this fraction of the squared norms involved, which far exceeds float32 rounding error.
_ROUNDING_TOLERANCE = 1e-5

# Each dtype represents every integer below its limit exactly. Ordered fastest first.
_EXACT_INTEGER_LIMITS = {np.float32: 2**24, np.float64: 2**53, np.int64: 2**63}


def quantize(embedding: Column, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or has a null or non-finite value."""
    quantized = F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    return F.when(F.forall(embedding, is_finite), quantized)


def _to_padded_matrix(
    lists: pa.Array | pa.ChunkedArray, min_width: int = 0
) -> np.ndarray:
    """Convert lists to the rows of a zero-padded matrix with at least ``min_width`` columns."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    lengths = lists.value_lengths().to_numpy()
    values = lists.flatten().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _distances_to(points: np.ndarray, pivot: np.ndarray) -> np.ndarray:
    return np.linalg.norm(
        points - np.pad(pivot, (0, points.shape[1] - len(pivot))), axis=1
    )


def choose_pivots(vectors: DataFrame, n_pivots: int, sample_rows: int) -> np.ndarray:
    """Select pivots by farthest-first traversal of a deterministic sample. Pivots affect speed, never the result."""
    sample = collect_hash_sample(vectors, "vec_id", sample_rows)
    points = (
        _to_padded_matrix(sample["vector"], 1).astype(np.float64)
        if len(sample)
        else np.zeros((1, 1))
    )
    pivot_indices = []
    min_distances = np.full(len(points), np.inf)
    for _ in range(n_pivots):
        pivot_indices.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, _distances_to(points, points[pivot_indices[-1]])
        )
    return points[pivot_indices]


def pivot_table(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Return ``vec_id`` and ``vector`` with pivot ``distances``, squared norm (``square``) and nearest ``pivot``."""

    def add_pivot_columns(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _to_padded_matrix(batch["vector"], pivots.shape[1]).astype(
                np.float64
            )
            distances = np.stack(
                [_distances_to(points, pivot) for pivot in pivots], axis=1
            )
            rows = pa.FixedSizeListArray.from_arrays(distances.ravel(), len(pivots))
            new_cols = (
                rows.cast(pa.list_(pa.float64())),
                np.square(points).sum(axis=1),
                distances.argmin(axis=1),
            )
            yield pa.record_batch(
                [*batch.columns, *new_cols],
                [*batch.schema.names, "distances", "square", "pivot"],
            )

    return materialize(
        vectors.mapInArrow(add_pivot_columns, _PIVOT_TABLE_SCHEMA), "pivot-table"
    )


def top_k_with_pruning(
    query: np.ndarray,
    vectors: np.ndarray,
    bounds: np.ndarray,
    k: int,
    floor: int = -_INT64_INFO.max,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the indices of the top k rows of ``vectors``, their scores, and the number of rows scored.

    ``bounds`` are upper bounds on the scores, or minus infinity for excluded rows. Scores below ``floor`` are ignored,
    and ties go to the earlier row. Rows are scored in growing batches, and the floor rises as better rows are found.
    """
    pending = np.flatnonzero(bounds >= floor)
    pending = pending[np.argsort(-bounds[pending])]
    top_rows = np.empty(0, np.int64)
    top_scores = np.empty(0, np.int64)
    n_scored = 0
    while len(pending):
        batch_size = 4 * max(k, n_scored)
        batch = pending[:batch_size]
        pending = pending[batch_size:]
        n_scored += len(batch)
        scores = vectors.take(batch, axis=0) @ query
        scores = (
            scores.clip(-_INT64_INFO.max, _INT64_INFO.max)
            if scores.dtype == object
            else scores
        ).astype(np.int64)
        if (mask := scores >= floor).any():
            top_rows = np.concatenate([top_rows, batch[mask]])
            top_scores = np.concatenate([top_scores, scores[mask]])
            ranking = np.lexsort((top_rows, -top_scores))[:k]
            top_rows = top_rows[ranking]
            top_scores = top_scores[ranking]
            if len(top_rows) == k:
                floor = top_scores[-1]
                pending = pending[bounds[pending] >= floor]
    return top_rows, top_scores, n_scored


def _select_exact_dtype(max_sq_norm: float) -> type:
    """Return the fastest dtype for exact inner products. No partial sum exceeds the longer vector's squared norm."""
    return next(
        (
            dtype
            for dtype, limit in _EXACT_INTEGER_LIMITS.items()
            if max_sq_norm < limit / 2
        ),
        object,
    )


def _search_block(
    queries: pa.Table, candidates: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    candidates = candidates.sort_by("vec_id")
    ids = candidates["vec_id"].to_numpy()
    combined = pa.concat_tables([queries, candidates], promote_options="permissive")
    sq_norms = combined["square"].to_numpy()
    matrix = _to_padded_matrix(combined["vector"]).astype(
        _select_exact_dtype(sq_norms.max())
    )
    dists = _to_padded_matrix(combined["distances"])
    sq_bounds = sq_norms + _ROUNDING_TOLERANCE * (sq_norms + dists.max(axis=1) ** 2)
    dists = dists.astype(np.float32)
    vectors = matrix[len(queries) :]
    vec_sq_bounds = sq_bounds[len(queries) :]
    vec_dists = dists[len(queries) :].T.copy()

    query_ids = queries["vec_id"].to_numpy()
    floors = queries["floor"].to_numpy()
    diffs = np.empty_like(vec_dists)
    hit_rows = []
    scores = []
    for query_id, floor, query, sq_bound, query_dists in zip(
        query_ids, floors, matrix, sq_bounds, dists, strict=False
    ):
        min_dist = np.abs(
            np.subtract(vec_dists, query_dists[:, None], out=diffs), out=diffs
        ).max(axis=0)
        bounds = np.maximum(
            (sq_bound + vec_sq_bounds - np.square(min_dist, dtype=np.float64)) / 2,
            -_INT64_INFO.max,
        )
        if exclude_self:
            bounds[ids == query_id] = -np.inf
        top_rows, top_scores, _ = top_k_with_pruning(query, vectors, bounds, k, floor)
        hit_rows.append(top_rows)
        scores.append(top_scores)
    hits = (
        query_ids.repeat([len(rows) for rows in hit_rows]),
        ids[np.concatenate(hit_rows)],
        np.concatenate(scores),
    )
    return pa.table(list(hits), names=["query_id", "vec_id", "score"])


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vectors = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    return deduplicate_by_key(vectors, "vec_id").where(
        F.forall("vector", lambda x: x.isNotNull())
    )


def _assign_blocks(
    candidates: DataFrame, n_pivots: int, block_rows: int
) -> tuple[Column, int]:
    """Return an expression that hashes each row to one of its pivot's blocks, and the total number of blocks."""
    pivot_counts = candidates.groupBy("pivot").count().toArrow()
    n_blocks = np.zeros(n_pivots, np.int64)
    n_blocks[pivot_counts["pivot"].to_numpy()] = -(
        -pivot_counts["count"].to_numpy() // block_rows
    )
    offset, count = (
        F.lit(values.tolist())[F.col("pivot")]
        for values in (n_blocks.cumsum() - n_blocks, n_blocks)
    )
    return offset + F.pmod(F.xxhash64("vec_id"), F.greatest(count, F.lit(1))), int(
        n_blocks.sum()
    )


def promising_blocks(
    queries: DataFrame, candidates: DataFrame, n_pivots: int, n_blocks: int
) -> DataFrame:
    """Pair each query's ``vec_id`` with every ``block``, except its own, whose score bound reaches its ``floor``."""
    ranges = {
        name: F.array(*(agg_func(F.col("distances")[k]) for k in range(n_pivots)))
        for name, agg_func in (("nearest", F.min), ("farthest", F.max))
    }
    blocks = candidates.groupBy("block").agg(
        F.max("square").alias("longest"), *(v.alias(k) for k, v in ranges.items())
    )
    gaps = (
        f"nearest[{k}] - distances[{k}], distances[{k}] - farthest[{k}]"
        for k in range(n_pivots)
    )
    margin = f"{_ROUNDING_TOLERANCE} * (square + longest + pow(array_max(distances) + array_max(farthest), 2))"
    bound = f"greatest((square + longest + {margin} - pow(greatest(0, {', '.join(gaps)}), 2)) / 2, -{_INT64_INFO.max})"
    pairs = queries.withColumn(
        "block", F.expr(f"explode(array_remove(sequence(0L, {n_blocks - 1}), block))")
    )
    reaches_floor = F.expr(f"{bound} >= floor")
    lookup_size = n_blocks * n_pivots
    probes = lookup_join(
        pairs,
        blocks,
        ["block"],
        salt=["vec_id"],
        condition=reaches_floor,
        lookup_rows=lookup_size,
    )
    return materialize(probes.select("vec_id", "block"), "visits")


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    *,
    exclude_self: bool = True,
    n_pivots: int = 32,
    pivot_sample_rows: int = 2048,
    block_rows: int = 4096,
) -> DataFrame:
    """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` for up to k best candidates per query.

    Both inputs have ``vec_id`` and ``vector``, an array of integers. Ties go to the smaller id. Every candidate is
    searched; only the pivots come from a sample of ``pivot_sample_rows`` rows.

    Rows with a null id, a null vector or a null component are dropped, and ids are deduplicated. Shorter vectors,
    including empty ones, are zero-padded. Scores are exact and saturate at ±(2⁶³ - 1). Other columns
    are ignored, and the result is empty if either input is empty.
    """
    if min(k, n_pivots, pivot_sample_rows, block_rows) < 1:
        raise ValueError(
            "k and the numbers of pivots, sampled rows and rows per block must be positive"
        )
    candidates = _filter_valid_vectors(candidates)
    pivots = choose_pivots(candidates, n_pivots, pivot_sample_rows)
    queries, candidates = pivot_table(
        _filter_valid_vectors(queries), pivots
    ), pivot_table(candidates, pivots)

    block, n_blocks = _assign_blocks(candidates, n_pivots, block_rows)
    queries, candidates = (
        side.withColumn("block", block) for side in (queries, candidates)
    )

    def search_block(block_queries: pa.Table, block_candidates: pa.Table) -> pa.Table:
        if len(block_queries) and len(block_candidates):
            return _search_block(block_queries, block_candidates, k, exclude_self)
        return pa.table(
            [pa.array([], pa.int64())] * 3, names=["query_id", "vec_id", "score"]
        )

    def search(routed_queries: DataFrame, probes: DataFrame) -> DataFrame:
        probe_counts = probes.groupBy("block").count()
        *sides, key = salt_skewed_keys(
            routed_queries,
            candidates,
            probe_counts,
            by=["vec_id"],
            tile_rows=block_rows,
        )
        n_tiles = n_blocks + probes.count() // block_rows
        n_tasks = max(min(n_tiles, _MAX_TASKS), default_partitions(probes.sparkSession))
        query_groups, candidate_groups = (
            side.repartition(n_tasks, *key).groupBy(*key) for side in sides
        )
        return query_groups.cogroup(candidate_groups).applyInArrow(
            search_block, _HITS_SCHEMA
        )

    initial_hits = materialize(
        search(queries.withColumn("floor", F.lit(-_INT64_INFO.max)), queries),
        "first-hits",
    )
    floors = initial_hits.groupBy(F.col("query_id").alias("vec_id"))
    floors = floors.agg(F.when(F.count("*") == k, F.min("score")).alias("floor"))
    queries = queries.join(floors, "vec_id", "left").withColumn(
        "floor", F.coalesce("floor", F.lit(-_INT64_INFO.max))
    )
    probes = promising_blocks(queries, candidates, n_pivots, n_blocks)
    remaining_hits = search(
        queries.drop("block").join(probes.hint("merge"), "vec_id"), probes
    )

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = initial_hits.union(remaining_hits).withColumn("rank", rank)
    return ranked.where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
