"""Detect personal data (PII) by bootstrapping from seed entities (Brin, 1998; Agichtein and Gravano, 2000).

Seeds are the email addresses, IP addresses, card numbers and phone numbers that pass format validation, plus any values
supplied by the caller. Every identifier-like string is an instance, linked to the lexical patterns it occurs in.
Bootstrapping alternates between scoring patterns by their known instances and scoring unknown instances by their
confident patterns. For example, "call me on _" can detect phone numbers without a country code, which no seed rule
accepts.

If any pattern is confident, the texts are rescanned for other values that fill its slot, such as names or short
numbers. These slot fillers are added to the graph, which is then rescored, so a slot that mostly contains ordinary
words produces no detections.
"""

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skypass.llm.corpus import map_texts, deduplicate_by_key
from skypass.llm.identifiers import (
    PII_KINDS,
    Mention,
    SlotMatcher,
    mentions,
    build_shape_pattern,
)
from skypass.operators.joins import lookup_join
from skypass.sources.scratch import materialize

_MENTIONS_SCHEMA = "mentions array<struct<kind: string, start: int, end: int, value: string, patterns: array<string>>>"

# Limits on the number of shapes and patterns sent to each task at once.
_MOST_SHAPES, _PATTERNS_PER_PASS = 1_000, 100_000


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings that control how aggressively bootstrapping generalises from the seeds.

    A pattern's confidence for a kind is the total confidence of its instances of that kind, divided by its instance
    count plus one, with unknown instances weighted by ``unknown_weight``. A pattern is used to find new instances if it
    has at least ``min_support`` distinct instances of that kind and reaches ``min_confidence``. Instances found in one
    iteration become seeds for the next; a low ``max_iterations`` limits semantic drift.
    """

    min_support: int = 5
    min_confidence: float = 0.8
    unknown_weight: float = 0.25
    max_iterations: int = 3


def _instance_key() -> Column:
    return F.xxhash64(F.lower("value")).alias("instance")


def _select_most_confident_kind(scored: DataFrame) -> DataFrame:
    """Return the highest-confidence ``kind`` for each ``instance``, breaking ties alphabetically."""
    best_kind = F.min_by("kind", F.struct(-F.col("confidence"), "kind")).alias("kind")
    return scored.groupBy("instance").agg(
        best_kind, F.max("confidence").alias("confidence")
    )


def _deterministic_sum(value: Column) -> Column:
    """Sum as decimals so that the result is independent of row order and threshold checks are reproducible."""
    return F.sum(value.cast("decimal(18, 9)")).cast("double")


def find_confident_patterns(
    graph: DataFrame, known_instances: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return ``pattern``, ``kind`` and ``confidence`` for the patterns that meet the configured thresholds.

    ``graph`` holds the edges between ``pattern`` and ``instance``. Patterns are scored against ``known_instances``.
    """
    edges = lookup_join(
        graph, known_instances, ["instance"], salt=["pattern"], how="left"
    )
    stats_by_kind = edges.groupBy("pattern", "kind").agg(
        F.count("*").alias("support"),
        _deterministic_sum(F.col("confidence")).alias("evidence"),
    )
    weight = F.when(F.col("kind").isNull(), config.unknown_weight).otherwise(
        1.0
    ) * F.col("support")
    patterns = stats_by_kind.groupBy("pattern").agg(
        F.max(F.struct("evidence", "support", "kind")).alias("best"),
        F.sum(weight).alias("total"),
    )
    patterns = patterns.selectExpr(
        "pattern",
        "best.kind",
        "best.support",
        "best.evidence / (total + 1) AS confidence",
    )
    is_confident = (F.col("support") >= config.min_support) & (
        F.col("confidence") >= config.min_confidence
    )
    return patterns.where(is_confident).drop("support")


def bootstrap_instances(
    graph: DataFrame, seeds: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return the seeds and the instances bootstrapped from them, each with its ``kind`` and ``confidence``."""
    known_instances = seeds
    for _ in range(config.max_iterations):
        patterns = materialize(
            find_confident_patterns(graph, known_instances, config), "patterns"
        )
        if patterns.isEmpty():
            break
        # Combine confidences with noisy-OR: an instance is wrong only if all of its patterns are wrong.
        confidence = (
            1 - F.exp(_deterministic_sum(F.log1p(-F.col("confidence"))))
        ).alias("confidence")
        matches = lookup_join(graph, patterns, ["pattern"], salt=["instance"]).groupBy(
            "instance", "kind"
        )
        new_instances = materialize(
            _select_most_confident_kind(matches.agg(confidence)).join(
                known_instances, "instance", "left_anti"
            ),
            "instances",
        )
        if new_instances.isEmpty():
            break
        known_instances = known_instances.unionByName(new_instances)
    return known_instances


def _compile_seed_shapes(seeds: DataFrame) -> list[re.Pattern]:
    values = seeds.selectExpr("0 AS doc_id", "value AS text")
    shapes = map_texts(
        values,
        lambda value: (build_shape_pattern(value.decode(errors="replace")),),
        "shape string",
    )
    shapes = (
        shapes.select("shape")
        .dropna()
        .distinct()
        .limit(_MOST_SHAPES + 1)
        .toArrow()["shape"]
        .to_pylist()
    )
    if len(shapes) > _MOST_SHAPES:
        raise ValueError(
            f"the seeds have more than {_MOST_SHAPES} shapes; search for them in several runs"
        )
    return list(map(re.compile, shapes))


def _extract_mentions(
    docs: DataFrame, extractor: Callable[[str], list[Mention]]
) -> DataFrame:
    """Return one row per mention, plus a row with null mention fields for each document that has none."""
    mentions_df = map_texts(
        docs, lambda text: (extractor(text.decode(errors="replace")),), _MENTIONS_SCHEMA
    )
    mentions_df = mentions_df.select("doc_id", F.inline_outer("mentions"))
    return materialize(
        mentions_df.select(
            "doc_id", "kind", "start", "end", "patterns", _instance_key()
        ),
        "mentions",
    )


def _build_pattern_graph(mentions_df: DataFrame) -> DataFrame:
    return materialize(
        mentions_df.select(
            "instance", F.explode("patterns").alias("pattern")
        ).distinct(),
        "pattern-graph",
    )


def _find_slot_mentions(
    docs: DataFrame, patterns: DataFrame, shapes: list[re.Pattern]
) -> Iterator[DataFrame]:
    """Yield the additional mentions that fill the patterns' slots, scanning the texts once per batch of patterns."""
    patterns = materialize(patterns.select("pattern"), "slots")
    n_passes = math.ceil(patterns.count() / _PATTERNS_PER_PASS)
    for pass_idx in range(n_passes):
        matcher = SlotMatcher(
            patterns.where(F.pmod(F.hash("pattern"), n_passes) == pass_idx)
            .toArrow()["pattern"]
            .to_pylist()
        )
        yield _extract_mentions(
            docs, partial(matcher.further_mentions, shapes=shapes)
        ).where("start IS NOT NULL")


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    config: BootstrapConfig | None = None,
) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` of every document, sorted by start, then kind.

    A span has ``kind``, ``start`` and ``end`` (character offsets, end exclusive), ``confidence`` and ``proven``, which
    distinguishes format-validated spans from bootstrapped ones. ``seeds`` may supply additional ``value`` and ``kind``
    pairs in any format, such as names, usernames or employee ids.

    Null and empty texts have no spans. Texts are searched in full, in linear time. Rows with a null id are dropped, ids
    are deduplicated, other columns are ignored, and empty input produces empty output. A value repeated across many
    documents counts only once towards a pattern's support.
    """
    docs = deduplicate_by_key(docs)
    config = config or BootstrapConfig()
    shapes = [] if seeds is None else _compile_seed_shapes(seeds)
    mentions_df = _extract_mentions(docs, partial(mentions, shapes=shapes))

    rule_seeds = mentions_df.select("instance", "kind")
    all_seeds = (
        rule_seeds
        if seeds is None
        else rule_seeds.union(
            seeds.dropna(subset="value").select(_instance_key(), "kind")
        )
    )
    all_seeds = materialize(
        _select_most_confident_kind(
            all_seeds.dropna().withColumn("confidence", F.lit(1.0))
        ),
        "seeds",
    )
    known_instances = bootstrap_instances(
        graph := _build_pattern_graph(mentions_df), all_seeds, config
    )
    if slot_mentions := list(
        _find_slot_mentions(
            docs, find_confident_patterns(graph, known_instances, config), shapes
        )
    ):
        mentions_df = mentions_df.union(
            reduce(DataFrame.union, slot_mentions).distinct()
        )
        known_instances = bootstrap_instances(
            _build_pattern_graph(mentions_df), all_seeds, config
        )

    known_instances = known_instances.withColumnRenamed("kind", "learned_kind")
    spans = lookup_join(
        mentions_df.drop("patterns"),
        known_instances,
        ["instance"],
        salt=["doc_id", "start"],
        how="left",
    )
    kind = F.coalesce("kind", "learned_kind")
    span = F.struct(
        kind.alias("kind"),
        "start",
        "end",
        "confidence",
        F.col("kind").isNotNull().alias("proven"),
    )
    kind_order = F.array_position(F.lit(list(PII_KINDS)), kind)
    sortable_span = F.when(
        kind.isNotNull(), F.struct("start", kind_order, span.alias("span"))
    )
    return spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(sortable_span))["span"].alias("spans")
    )
