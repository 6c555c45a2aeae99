"""Score texts with a :class:`skypass.llm.kneser_ney.LanguageModel`, using a sharded join on n-gram keys.

A bounded number of the model's most frequent n-grams are looked up map-side. All others are shuffled to their shards.
Each n-gram's weight is stored in exactly one of the two places, so the sum equals the score under the full model.
Each shard's partial scores are also returned in blocks, one per bucket of documents.
"""

import math
from collections.abc import Iterator
from functools import cache, partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from skypass.llm.kneser_ney import UNITS_PER_NAT, LanguageModel
from skypass.llm.ngram_blocks import (
    BROADCAST_SHARD,
    WEIGHT_COLS,
    WeightTable,
    rows_to_batch,
    group_by_shard,
    compress,
    decompress,
    select_language_texts,
    pack_array,
    assign_shards,
    split_language_text_batches,
    unpack_array,
    replace_text_with_digest,
)
from skypass.llm.ngrams import (
    EMPTY,
    KIND_MASK,
    START,
    compute_ngram_keys,
    build_ngram_tokens,
    compute_token_keys,
)
from skypass.llm.words import offsets_from_sizes
from skypass.operators.joins import lookup_join
from skypass.operators.partitioning import default_partitions
from skypass.sources.scratch import materialize

# Each task holds one model shard and that shard's n-grams from one lane (a salt bucket of texts).
# Lanes are sized so that a task handles the n-grams of about this much text.
_TEXT_BYTES_PER_TASK = 16_000_000

# Larger inputs are scored in multiple passes, so that only some of their n-grams are on disk at a time.
_TEXT_BYTES_PER_PASS = 100_000_000
_MAX_PASSES = 4

_LANE_KEY_COLS = ("lang", "shard", "lane")
_PARTIAL_SCORE_COLS = ("doc_id", "n_tokens", *WEIGHT_COLS)

# ``shares`` is a packed matrix with one row per name in ``_PARTIAL_SCORE_COLS``, plus a final row with each document's
# n-gram count in the block.
_LOOKUP_BLOCK_SCHEMA = pa.schema(
    {"lang": pa.string(), "shard": pa.int64(), "lane": pa.int64()}
    | dict.fromkeys(("shares", "ngrams", "codes"), pa.binary())
)
_LOOKUP_RESULT_SCHEMA = pa.schema({"bucket": pa.int64(), "shares": pa.binary()})


def _score_frequent_ngrams(
    tokens: list[np.ndarray], frequent: WeightTable
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return, per token, the keys of the n-grams ending in it, a mask of those resolved map-side, and total weights."""
    ngrams = np.column_stack(
        [compute_ngram_keys(tokens[: length + 1]) for length in range(len(tokens))]
    )
    is_resolved, ngram_weights = frequent.look_up(ngrams.ravel())
    kind_weights = frequent.look_up(np.arange(KIND_MASK + 1))[1][0]
    per_token_weight, kind_weights[EMPTY] = kind_weights[EMPTY], 0
    unknown_weights = kind_weights[tokens[0] & KIND_MASK] + per_token_weight * (
        tokens[0] != START
    )
    weights = sum(
        (ngram_weights[:, length :: len(tokens)] for length in range(len(tokens))),
        unknown_weights,
    )
    return ngrams, is_resolved.reshape(ngrams.shape), weights


def _build_lookup_blocks(
    batches: Iterator[pa.RecordBatch], order: int, frequent: pa.Table
) -> Iterator[pa.RecordBatch]:
    """For each batch of texts, yield one row of map-side scores and one row per shard with the n-grams to look up."""
    get_frequent_table = cache(
        lambda lang: WeightTable(frequent.filter(pc.equal(frequent["lang"], lang)))
    )
    for batch in split_language_text_batches(batches):
        lang, n_shards, lane = (
            batch[name][0].as_py() for name in ("lang", "n_shards", "lane")
        )
        doc_ids, (keys, lengths) = batch["doc_id"].to_numpy(), compute_token_keys(
            batch["text"].to_pylist()
        )
        ngrams, is_resolved, weights = _score_frequent_ngrams(
            build_ngram_tokens(keys, lengths, order), get_frequent_table(lang)
        )
        totals = np.add.reduceat(weights, offsets_from_sizes(lengths + 2)[:-1], axis=1)
        blocks = [
            (
                doc_ids[0] % n_shards,
                np.stack([doc_ids, lengths, *totals, 0 * lengths]),
                keys[:0],
            )
        ]

        doc_indices = np.repeat(np.arange(len(batch)), (lengths + 2) * order)[
            ~is_resolved.ravel()
        ]
        lookup_keys = ngrams[~is_resolved]
        for shard, indices in group_by_shard(assign_shards(lookup_keys, n_shards)):
            counts = np.bincount(doc_indices[indices])
            scores = np.zeros(
                (len(_PARTIAL_SCORE_COLS) + 1, np.count_nonzero(counts)), np.int64
            )
            scores[0], scores[-1] = doc_ids[np.flatnonzero(counts)], counts[counts > 0]
            blocks.append((shard, scores, lookup_keys[indices]))
        rows = (
            (
                lang,
                shard,
                lane,
                pack_array(scores.ravel(), "<i8"),
                *compress(shard_keys),
            )
            for shard, scores, shard_keys in blocks
        )
        yield rows_to_batch(rows, _LOOKUP_BLOCK_SCHEMA)


def _look_up_weights(blocks: pa.Table, shard: pa.Table, n_buckets: int) -> pa.Table:
    """Compute one shard's partial scores for each document, returning one row per bucket."""
    table = WeightTable(shard)
    block_scores = [np.empty((len(_PARTIAL_SCORE_COLS), 0), np.int64)]
    for scores, ngrams, codes in zip(
        blocks["shares"], blocks["ngrams"], blocks["codes"], strict=True
    ):
        scores = unpack_array(scores.as_py(), "<i8").reshape(
            len(_PARTIAL_SCORE_COLS) + 1, -1
        )
        lookup_keys, codes = decompress(ngrams.as_py(), codes.as_py())
        if len(lookup_keys):
            weights = table.look_up(lookup_keys)[1].take(codes, axis=1)
            scores[2:-1] = np.add.reduceat(
                weights, offsets_from_sizes(scores[-1])[:-1], axis=1
            )
        block_scores.append(scores[:-1])
    scores = np.hstack(block_scores)
    buckets = group_by_shard(assign_shards(pd.util.hash_array(scores[0]), n_buckets))
    return pa.table(
        rows_to_batch(
            (
                (bucket, pack_array(scores[:, indices].ravel(), "<i8"))
                for bucket, indices in buckets
            ),
            _LOOKUP_RESULT_SCHEMA,
        )
    )


def _sum_partial_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_ids, *scores = np.hstack(
            [
                unpack_array(row.as_py(), "<i8").reshape(len(_PARTIAL_SCORE_COLS), -1)
                for row in batch["shares"]
            ]
        )
        doc_indices, doc_ids = pd.factorize(doc_ids)
        totals = np.zeros((len(scores), len(doc_ids)), np.int64)
        for total, values in zip(totals, scores, strict=True):
            np.add.at(total, doc_indices, values)
        yield pa.record_batch([doc_ids, *totals], _PARTIAL_SCORE_COLS)


def _compute_total_weights(
    blocks: DataFrame, shards: DataFrame, n_tasks: int, n_buckets: int
) -> DataFrame:
    n_buckets = max(n_buckets, default_partitions(blocks.sparkSession))
    blocks, shards = (
        df.repartition(n_tasks, *_LANE_KEY_COLS).groupBy(*_LANE_KEY_COLS)
        for df in (blocks, shards)
    )
    cogrouped = blocks.cogroup(shards)
    partial_scores = cogrouped.applyInArrow(
        lambda lookups, shard: _look_up_weights(lookups, shard, n_buckets),
        from_arrow_schema(_LOOKUP_RESULT_SCHEMA),
    )
    sums = partial_scores.repartition(n_buckets, "bucket").mapInArrow(
        _sum_partial_scores, ", ".join(f"{name} bigint" for name in _PARTIAL_SCORE_COLS)
    )
    return materialize(
        sums.groupBy("doc_id").agg(
            *(F.sum(name).alias(name) for name in _PARTIAL_SCORE_COLS[1:])
        ),
        "total-weights",
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``n_tokens``, ``log_perplexity`` and ``if_unseen`` for each document.

    Log-perplexity is in nats per token, including the end marker. To penalise gibberish, an out-of-vocabulary token is
    treated as one of as many equally likely tokens as the model has outcomes. Languages the model has not seen get null
    scores. A null language is treated as ``und`` and a null text as empty. Texts of any length are scored in full. Ids
    must be unique, other columns are ignored, and empty input produces empty output.

    A model assigns much higher likelihood to its training texts than to similar unseen ones. For training texts,
    ``if_unseen`` is a leave-one-out estimate of log-perplexity that excludes each n-gram's own occurrence; for all
    other texts it equals ``log_perplexity``.
    """
    texts = select_language_texts(docs, F.col("doc_id").cast("bigint"))
    digests = materialize(replace_text_with_digest(texts), "text-digests")
    layout = digests.groupBy("lang").agg(F.sum("n_bytes").alias("n_bytes"))
    layout = materialize(
        layout.join(F.broadcast(model.languages), "lang", "left").fillna(
            {"n_shards": 1}
        ),
        "layout",
    )
    n_languages, n_bytes = layout.agg(F.count("*"), F.sum("n_bytes")).first()
    n_passes = min(math.ceil((n_bytes or 1) / _TEXT_BYTES_PER_PASS), _MAX_PASSES)
    n_lanes = F.ceil(
        F.col("n_bytes") / n_passes / F.col("n_shards") / _TEXT_BYTES_PER_TASK
    ).alias("n_lanes")
    layout = layout.select("lang", "n_shards", n_lanes)
    (n_groups,) = layout.agg(F.expr("sum(n_shards * n_lanes)")).first()
    n_tasks = max(n_groups or 0, default_partitions(docs.sparkSession))
    n_buckets = math.ceil((n_bytes or 1) / n_passes / _TEXT_BYTES_PER_TASK)

    is_frequent = F.col("shard") == BROADCAST_SHARD
    build_blocks = partial(
        _build_lookup_blocks,
        order=model.order,
        frequent=model.weights.where(is_frequent).toArrow(),
    )
    shards = lookup_join(
        model.weights.where(~is_frequent),
        layout,
        ["lang"],
        salt=["shard"],
        lookup_rows=n_languages,
    )
    shards = shards.withColumn("lane", F.expr("explode(sequence(0, n_lanes - 1))"))
    texts = lookup_join(
        texts, layout, ["lang"], salt=["doc_id"], lookup_rows=n_languages
    )
    totals = []
    for pass_index in range(n_passes):
        pass_texts = texts.where(F.pmod(F.xxhash64("doc_id"), n_passes) == pass_index)
        pass_texts = pass_texts.withColumn(
            "lane", F.spark_partition_id() % F.col("n_lanes")
        )
        blocks = pass_texts.mapInArrow(
            build_blocks, from_arrow_schema(_LOOKUP_BLOCK_SCHEMA)
        )
        totals.append(_compute_total_weights(blocks, shards, n_tasks, n_buckets))

    training_digests = model.trained_on.withColumn("trained_on", F.lit(True))
    digests = lookup_join(
        digests, training_digests, ["digest"], salt=["doc_id"], how="left"
    )
    digests = digests.join(F.broadcast(model.languages), "lang", "left")
    weight_exprs = {
        "log_perplexity": "weight",
        "if_unseen": "if(trained_on, left_out, weight)",
    }
    score_exprs = (
        f"if(n_shards > 0, -{expr} / {UNITS_PER_NAT} / (n_tokens + 1), NULL) AS {name}"
        for name, expr in weight_exprs.items()
    )
    scores = reduce(DataFrame.union, totals).join(digests.hint("merge"), "doc_id")
    return scores.selectExpr("doc_id", "lang", "n_tokens", *score_exprs)
