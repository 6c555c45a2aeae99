"""Train interpolated modified Kneser-Ney language models (Chen and Goodman, 1998), one per language.

The interpolated probability of a token is a product with one factor for each known n-gram that ends in it and one for
each known context before it. The model therefore stores one weight per n-gram, and a text's log-probability is the sum
of the weights of all its n-grams; see :mod:`skypass.llm.ngram_scoring`.

The model includes every word and n-gram of the trusted texts, and neither the model nor its vocabulary is ever
collected on one node. N-grams are partitioned into shards once and stay there. Context and suffix lookups are
deduplicated per shard, which limits join skew: even the most frequent word has at most one row per shard.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from skypass.llm.corpus import deduplicate_by_key
from skypass.llm.ngram_blocks import (
    BROADCAST_SHARD,
    WEIGHT_BLOCK_SCHEMA,
    WEIGHT_COLS,
    rows_to_batch,
    split_by_language,
    group_by_shard,
    compress,
    decompress,
    select_language_texts,
    assign_shards,
    split_language_text_batches,
    build_weight_blocks,
    replace_text_with_digest,
)
from skypass.llm.ngrams import (
    EMPTY,
    KIND_MASK,
    MARK,
    MAX_ORDER,
    N_FIXED_OUTCOMES,
    SHAPES,
    START,
    compute_ngram_keys,
    build_ngram_tokens,
    compute_token_keys,
)
from skypass.operators.partitioning import default_partitions
from skypass.sources.scratch import Materialize, materialize, temporary_tables

# Weights are stored as fixed-point integers at this scale, so sums do not depend on the order of addition.
UNITS_PER_NAT = 1 << 20

# Cap the number of languages, because tables with a few rows per language are broadcast.
MAX_LANGUAGES = 20_000

_SHARD_KEY_COLS = ("lang", "shard")
_COUNT_BLOCK_SCHEMA = pa.schema(
    {"lang": pa.string()}
    | dict.fromkeys(("shard", "n_shards", "length", "total"), pa.int64())
    | dict.fromkeys(("values", "codes"), pa.binary())
)
_CONTEXT_STAT_COLS = ("total", "n_followers", "n1", "n2", "n3", "n4")
_LOOKUP_REQUEST_SCHEMA = (
    "lang string, shard bigint, place int, ngram bigint, "
    + ", ".join(f"{n} bigint" for n in _CONTEXT_STAT_COLS)
)
_ESTIMATE_SCHEMA = "lang string, ngram bigint, count bigint, probability double, weight double, left_out double"


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``weights`` holds the n-gram blocks, and ``languages`` the shard count for each ``lang``.

    The empty n-gram applies to every token, and a word's weight is added to that of its shape. ``left_out`` is the
    leave-one-out estimate: the weight with the n-gram's count reduced by one and all totals unchanged. ``trained_on``
    holds the ``digest`` of each trusted text.
    """

    order: int
    languages: DataFrame
    weights: DataFrame
    trained_on: DataFrame


def _aggregate_counts(tokens: Sequence[np.ndarray], counts: np.ndarray) -> np.ndarray:
    """Sum counts by n-gram. The result has one row per token position (last token first), then a row of totals."""
    group_ids, keys = pd.factorize(compute_ngram_keys(tokens))
    table = np.empty((len(tokens) + 1, len(keys)), np.int64)
    for row, column in zip(table, tokens, strict=False):
        row[group_ids] = column
    table[-1] = np.bincount(group_ids, counts)
    return table


def _build_count_blocks(lang: str, n_shards: int, table: np.ndarray) -> pa.RecordBatch:
    parts = (
        (shard, table[:, indices])
        for shard, indices in group_by_shard(
            assign_shards(compute_ngram_keys(table[:-1]), n_shards)
        )
    )
    rows = (
        (lang, shard, n_shards, len(part) - 1, part[-1].sum(), *compress(part.ravel()))
        for shard, part in parts
    )
    return rows_to_batch(rows, _COUNT_BLOCK_SCHEMA)


def _read_counts(
    blocks: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[dict, np.ndarray]]:
    """Yield each block with its decompressed count table, in the layout of :func:`_aggregate_counts`."""
    for row_idx in range(len(blocks)):
        (block,) = blocks.slice(row_idx, 1).to_pylist()
        values, codes = decompress(block["values"], block["codes"])
        yield block, values[codes].reshape(block["length"] + 1, -1)


def _merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge a shard's blocks into one. Merging is incremental, so they need not all fit in memory at once."""
    merged = []
    for batch in batches:
        table = np.hstack([*merged, *(table for _, table in _read_counts(batch))])
        merged = [_aggregate_counts(table[:-1], table[-1])]
    yield _build_count_blocks(
        batch["lang"][0].as_py(), batch["n_shards"][0].as_py(), *merged
    )


def _count_continuations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the distinct tokens preceding each suffix. A suffix that starts a text has none and keeps its raw count."""
    for batch in batches:
        for block, (*suffix, _, counts) in _read_counts(batch):
            table = _aggregate_counts(suffix, np.where(suffix[-1] == START, counts, 1))
            yield _build_count_blocks(block["lang"], block["n_shards"], table)


def _count_ngrams(
    texts_df: DataFrame, order: int, n_partitions: int, materialize_temp: Materialize
) -> list[DataFrame]:
    """Return a DataFrame per order from 1, with one count block per shard. Lower orders hold continuation counts."""

    def count_top_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_language_text_batches(batches):
            tokens = np.stack(
                build_ngram_tokens(
                    *compute_token_keys(chunk["text"].to_pylist()), order
                )
            )
            tokens = tokens.compress(tokens[0] != START, axis=1)
            table = _aggregate_counts(tokens, np.ones(tokens.shape[1]))
            yield _build_count_blocks(
                chunk["lang"][0].as_py(), chunk["n_shards"][0].as_py(), table
            )

    schema = from_arrow_schema(_COUNT_BLOCK_SCHEMA)
    level_dfs = [texts_df]
    for count_fn in (count_top_order, *[_count_continuations] * (order - 1)):
        shard_groups = (
            level_dfs[-1]
            .mapInArrow(count_fn, schema)
            .repartition(n_partitions, *_SHARD_KEY_COLS)
            .groupBy(*_SHARD_KEY_COLS)
        )
        level_dfs.append(
            materialize_temp(
                shard_groups.applyInArrow(_merge_counts, schema), "ngram-counts"
            )
        )
    return level_dfs[:0:-1]


def _compute_context_stats(
    partial_stats_df: DataFrame, materialize_temp: Materialize
) -> tuple[DataFrame, DataFrame]:
    """Compute each context's ``total`` count and ``backoff`` mass, and each language's ``discounts``.

    The discounts apply to counts of 0, 1, 2 and 3 or more. A language with too little text to estimate them falls back
    to fixed values.
    """
    contexts_df = materialize_temp(
        partial_stats_df.groupBy("lang", "ngram").agg(
            *(F.sum(name).alias(name) for name in _CONTEXT_STAT_COLS)
        ),
        "contexts",
    )
    n = {k: F.sum(f"n{k}") for k in (1, 2, 3, 4)}
    base_discount = F.try_divide(n[1], n[1] + 2 * n[2])
    estimates = F.array(
        *(k - (k + 1) * base_discount * F.try_divide(n[k + 1], n[k]) for k in (1, 2, 3))
    )
    is_valid = (F.least(*n.values()) > 0) & (F.array_min(estimates) > 0)
    discounts = F.array_prepend(
        F.when(is_valid, estimates).otherwise(F.lit([0.5, 1.0, 1.5])), 0.0
    )
    discounts = materialize_temp(
        contexts_df.groupBy("lang").agg(discounts.alias("discounts")), "discounts"
    )
    backoff_expr = "(discounts[1] * n1 + discounts[2] * n2 + discounts[3] * (n_followers - n1 - n2)) / total AS backoff"
    return (
        contexts_df.join(F.broadcast(discounts), "lang").selectExpr(
            "lang", "ngram", "total", backoff_expr
        ),
        discounts,
    )


def _to_log_weights(df: DataFrame, count_expr: str, factor_expr: str) -> DataFrame:
    return df.selectExpr(
        "lang",
        "ngram",
        f"{count_expr} AS count",
        *(f"ln({factor_expr}) AS {name}" for name in WEIGHT_COLS),
    )


def _decode_unigram_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, (keys, counts) in _read_counts(batch):
            yield pa.record_batch(
                {
                    "lang": pa.repeat(block["lang"], len(keys)),
                    "ngram": keys,
                    "count": counts,
                }
            )


def _estimate_unigrams(
    blocks: DataFrame, materialize_temp: Materialize
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the estimates for tokens and shapes, and the weights of the uniform distribution they back off to.

    A shape represents the out-of-vocabulary words with that shape. These are assumed to be as frequent as singletons,
    the words with a count of 1 (Good, 1953), and each gets an extra factor of the uniform probability for its spelling.
    A singleton's ``left_out`` weight is NaN, because leaving it out would remove it from the vocabulary.
    """
    kind = F.col("ngram").bitwiseAND(KIND_MASK)
    tokens_df = materialize_temp(
        blocks.mapInArrow(
            _decode_unigram_blocks, "lang string, ngram bigint, count bigint"
        ),
        "unigram-counts",
    )
    tokens_df = tokens_df.withColumn("rare", (kind != MARK) & (F.col("count") == 1))
    shapes_df = (
        tokens_df.where("rare")
        .groupBy("lang", kind.alias("ngram"))
        .count()
        .withColumn("rare", F.lit(False))
    )
    counts_df = tokens_df.unionByName(shapes_df)

    partial_stats = (f"int(count = {k}) AS n{k}" for k in (1, 2, 3, 4))
    partial_stats = counts_df.selectExpr(
        "lang",
        f"{EMPTY}L AS ngram",
        "count AS total",
        "1 AS n_followers",
        *partial_stats,
    )
    context_df, discounts_df = _compute_context_stats(partial_stats, materialize_temp)
    uniform_df = tokens_df.groupBy("lang").agg(
        (1 / (F.count_if(kind != MARK) + N_FIXED_OUTCOMES)).alias("uniform")
    )
    base_df = materialize_temp(
        context_df.drop("ngram").join(discounts_df, "lang").join(uniform_df, "lang"),
        "uniform-probabilities",
    )

    discounted, discounted_left_out = (
        f"({n} - discounts[int(least({n}, 3))]) / total" for n in ("count", "count - 1")
    )
    estimates_df = counts_df.join(F.broadcast(base_df), "lang").selectExpr(
        "lang",
        "ngram",
        "count",
        f"{discounted} + backoff * uniform AS probability",
        f"log1p({discounted} / (backoff * uniform)) AS weight",
        f"if(rare, double('NaN'), log1p({discounted_left_out} / (backoff * uniform))) AS left_out",
    )
    uniform_factors_df = base_df.withColumn("ngram", F.explode(F.lit([EMPTY, *SHAPES])))
    return materialize_temp(estimates_df, "estimates"), [
        _to_log_weights(uniform_factors_df, "0", "uniform"),
        _to_log_weights(context_df, "0", "backoff"),
    ]


def _get_lower_order_keys(
    tokens: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct context and suffix keys, and each n-gram's context index and suffix index into them."""
    indices, keys = pd.factorize(
        np.concatenate(
            [compute_ngram_keys(tokens[1:]), compute_ngram_keys(tokens[:-1])]
        )
    )
    return keys, *indices.reshape(2, -1)


def _build_lookup_requests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per shard and lower-order n-gram it needs, with the shard's partial context statistics for it."""
    for batch in batches:
        for block, (*tokens, counts) in _read_counts(batch):
            keys, context_indices, _ = _get_lower_order_keys(tokens)
            stat_terms = zip(
                _CONTEXT_STAT_COLS,
                (counts, None, *(counts == k for k in (1, 2, 3, 4))),
                strict=True,
            )
            yield pa.record_batch(
                {name: pa.repeat(block[name], len(keys)) for name in _SHARD_KEY_COLS}
                | {"place": np.arange(len(keys), dtype=np.int32), "ngram": keys}
                | {
                    name: np.bincount(context_indices, term, len(keys)).astype(np.int64)
                    for name, term in stat_terms
                }
            )


def _resolve_lookup_requests(
    requests_df: DataFrame, lower_order_df: DataFrame, contexts_df: DataFrame
) -> DataFrame:
    """Return one row per shard with ``total``, ``backoff`` and ``probability`` arrays for the n-grams it requested."""
    lookup_df = lower_order_df.join(
        contexts_df.hint("merge"), ["lang", "ngram"], "full"
    )
    resolved_df = requests_df.select(*_SHARD_KEY_COLS, "place", "ngram").join(
        lookup_df.hint("merge"), ["lang", "ngram"]
    )
    value_cols = "total", "backoff", "probability"
    result_struct = F.struct(
        "place", *(F.col(name).cast("float").alias(name) for name in value_cols)
    )
    results_df = resolved_df.groupBy(*_SHARD_KEY_COLS).agg(
        F.sort_array(F.collect_list(result_struct)).alias("answers")
    )
    return results_df.select(
        *_SHARD_KEY_COLS, *(f"answers.{name}" for name in value_cols)
    )


def _estimate_probabilities(blocks: pa.Table, answers: pa.Table) -> pa.Table:
    """Compute each n-gram's ``probability`` and ``weight``, the log ratio of that probability to backoff alone."""
    ((block, (*tokens, counts)),) = _read_counts(blocks)
    _, context_indices, suffix_indices = _get_lower_order_keys(tokens)
    total, backoff, lower_order_prob = (
        answers[name][0]
        .values.to_numpy(zero_copy_only=False)
        .astype(np.float64)[indices]
        for name, indices in (
            ("total", context_indices),
            ("backoff", context_indices),
            ("probability", suffix_indices),
        )
    )
    discounted, discounted_left_out = (
        (n - np.take(block["discounts"], n, mode="clip")) / total
        for n in (counts, counts - 1)
    )
    backoff_prob = backoff * lower_order_prob
    return pa.table(
        {
            "lang": pa.repeat(block["lang"], len(counts)),
            "ngram": compute_ngram_keys(tokens),
            "count": counts,
            "probability": discounted + backoff_prob,
            "weight": np.log1p(discounted / backoff_prob),
            "left_out": np.log1p(discounted_left_out / backoff_prob),
        }
    )


def _to_model_blocks(
    estimates: pa.RecordBatch | pa.Table, n_shards: int, frequent_threshold: float
) -> pa.RecordBatch:
    """Pack one language's weights into blocks. Frequent n-grams, shapes and the empty n-gram are broadcast."""
    keys, counts, *weights = (
        estimates[name].to_numpy() for name in ("ngram", "count", *WEIGHT_COLS)
    )
    is_broadcast = (counts >= frequent_threshold) | np.isin(keys, [EMPTY, *SHAPES])
    shards = np.where(is_broadcast, BROADCAST_SHARD, assign_shards(keys, n_shards))
    return build_weight_blocks(
        estimates["lang"][0].as_py(),
        shards,
        keys,
        [np.rint(w * UNITS_PER_NAT) for w in weights],
    )


def _build_lower_order_blocks(
    weight_dfs: list[DataFrame], languages_df: DataFrame, frequent_threshold: float
) -> DataFrame:
    """Build lower-order blocks, summing each n-gram's weights for its last token and as the next token's context."""
    weights_df = reduce(DataFrame.unionByName, weight_dfs).groupBy("lang", "ngram")
    weights_df = weights_df.agg(
        *(F.sum(name).alias(name) for name in ("count", *WEIGHT_COLS))
    )
    is_shape = F.col("ngram").isin(*SHAPES)
    shapes_df = weights_df.where(is_shape).selectExpr(
        "lang", "ngram AS shape", "weight AS of_shape"
    )
    words_df = weights_df.withColumn(
        "shape", F.when(~is_shape, F.col("ngram").bitwiseAND(KIND_MASK))
    )
    residual_weights = {
        name: F.expr(f"nanvl({name} - coalesce(of_shape, 0), 0)")
        for name in WEIGHT_COLS
    }
    weights_df = words_df.join(
        F.broadcast(shapes_df), ["lang", "shape"], "left"
    ).withColumns(residual_weights)

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_by_language(batches):
            yield _to_model_blocks(
                chunk, chunk["n_shards"][0].as_py(), frequent_threshold
            )

    return weights_df.join(F.broadcast(languages_df), "lang").mapInArrow(
        build_blocks, from_arrow_schema(WEIGHT_BLOCK_SCHEMA)
    )


def _weights(
    count_dfs: list[DataFrame],
    languages_df: DataFrame,
    n_frequent: int,
    n_partitions: int,
    materialize_temp: Materialize,
) -> DataFrame:
    """Compute the model's weight blocks from the n-gram counts of each order."""
    # Counts and context totals sum to at most 2 * n_tokens per order, so at most n_frequent n-grams reach the threshold.
    n_tokens = count_dfs[-1].agg(F.sum("total")).first()[0] or 0
    frequent_threshold = 2 * len(count_dfs) * n_tokens / n_frequent

    def build_top_order_blocks(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        return pa.table(
            _to_model_blocks(
                _estimate_probabilities(blocks, answers),
                blocks["n_shards"][0].as_py(),
                frequent_threshold,
            )
        )

    lower_order_df, lower_weight_dfs = _estimate_unigrams(
        count_dfs[0], materialize_temp
    )
    lower_weight_dfs.append(lower_order_df.drop("probability"))
    top_block_dfs = []
    for blocks in count_dfs[1:]:
        requests_df = blocks.mapInArrow(_build_lookup_requests, _LOOKUP_REQUEST_SCHEMA)
        contexts_df, discounts_df = _compute_context_stats(
            requests_df.where("total > 0"), materialize_temp
        )
        lower_weight_dfs.append(_to_log_weights(contexts_df, "total", "backoff"))
        cogroup_inputs = blocks.join(
            F.broadcast(discounts_df), "lang"
        ), materialize_temp(
            _resolve_lookup_requests(requests_df, lower_order_df, contexts_df),
            "answers",
        )
        grouped_counts, grouped_lookups = (
            df.repartition(n_partitions, *_SHARD_KEY_COLS).groupBy(*_SHARD_KEY_COLS)
            for df in cogroup_inputs
        )
        cogrouped = grouped_counts.cogroup(grouped_lookups)
        if blocks is count_dfs[-1]:
            top_block_dfs.append(
                cogrouped.applyInArrow(
                    build_top_order_blocks, from_arrow_schema(WEIGHT_BLOCK_SCHEMA)
                )
            )
        else:
            lower_order_df = materialize_temp(
                cogrouped.applyInArrow(_estimate_probabilities, _ESTIMATE_SCHEMA),
                "estimates",
            )
            lower_weight_dfs.append(lower_order_df.drop("probability"))
    block_dfs = (
        _build_lower_order_blocks(lower_weight_dfs, languages_df, frequent_threshold),
        *top_block_dfs,
    )
    return reduce(
        DataFrame.union, (materialize(df, "language-model") for df in block_dfs)
    )


def train_language_model(
    trusted_df: DataFrame,
    order: int = 2,
    shard_bytes: int = 4_000_000,
    n_frequent: int = 2_000_000,
) -> LanguageModel:
    """Train a model of the given order for each ``lang``, keeping every word and n-gram in its ``text``.

    Each language gets one shard per ``shard_bytes`` of text. Up to ``n_frequent`` of the most frequent n-grams are
    stored separately for map-side lookup. Neither setting affects scores.

    A null language is treated as ``und``, and a null text as an empty one, which contains only the end marker. Texts
    are never truncated, and duplicate texts each count. If a ``doc_id`` column is present, rows with a null id are
    dropped and the rest are deduplicated by id. Other columns are ignored. Empty input gives a model with no languages.
    """
    if not 1 <= order <= MAX_ORDER or min(shard_bytes, n_frequent) < 1:
        raise ValueError(
            f"the order must be 1 to {MAX_ORDER}, and shard_bytes and n_frequent at least 1"
        )
    spark = trusted_df.sparkSession
    texts_df = select_language_texts(
        deduplicate_by_key(trusted_df) if "doc_id" in trusted_df.columns else trusted_df
    )
    digests_df = materialize(replace_text_with_digest(texts_df), "trusted-digests")
    languages_df = digests_df.groupBy("lang").agg(
        F.ceil(F.sum("n_bytes") / shard_bytes).alias("n_shards")
    )
    languages_df = materialize(languages_df, "languages")
    n_languages, n_shards = languages_df.agg(F.count("*"), F.sum("n_shards")).first()
    if n_languages > MAX_LANGUAGES:
        raise ValueError(
            f"lang has {n_languages} values, more than there are languages"
        )

    n_partitions = max(n_shards or 0, default_partitions(spark))
    with temporary_tables(spark) as materialize_temp:
        count_dfs = _count_ngrams(
            texts_df.join(F.broadcast(languages_df), "lang"),
            order,
            n_partitions,
            materialize_temp,
        )
        weights_df = _weights(
            count_dfs, languages_df, n_frequent, n_partitions, materialize_temp
        )
    return LanguageModel(
        order, languages_df, weights_df, digests_df.select("digest").distinct()
    )
