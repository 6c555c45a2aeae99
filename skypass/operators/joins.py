"""Equi-joins that handle skewed join keys.

Catalyst's size estimates ignore the rows that generators add, so these joins always use explicit join strategy hints.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, TimestampType

from skypass.operators.partitioning import default_partitions
from skypass.sources.scratch import materialize

# Session config key for the maximum row count at which a narrow table is broadcast.
MAX_BROADCAST_ROWS_KEY = "spark.skypass.maxBroadcastRows"
_DEFAULT_BROADCAST_ROWS = 500_000

# Keys with more fact rows than this are salted. Rows per key cannot be counted in a stream, so all its keys are salted.
_FACTS_PER_TILE = 1_000_000
_STREAM_SALT_BUCKETS = 32

# Shuffling a fact row costs about as much as comparing it with this many lookup rows.
_COMPARISONS_PER_FACT = 32

_FIXED_WIDTH_TYPES = (BooleanType, NumericType, TimestampType)


def can_broadcast(spark: SparkSession, n_rows: int) -> bool:
    """Return whether a narrow table with ``n_rows`` rows is small enough to broadcast."""
    return n_rows <= int(
        spark.conf.get(MAX_BROADCAST_ROWS_KEY, str(_DEFAULT_BROADCAST_ROWS))
    )


def _prefix_right_keys(right: DataFrame, keys: Sequence[str]) -> DataFrame:
    return right.withColumnsRenamed({key: f"_right_{key}" for key in keys})


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    condition: Column | None,
    how: str,
) -> DataFrame:
    """Equi-join on ``keys`` and an optional extra condition, dropping the right side's key columns."""
    predicates = [F.col(key) == F.col(f"_right_{key}") for key in keys] + (
        [] if condition is None else [condition]
    )
    return left.join(_prefix_right_keys(right, keys), predicates, how).drop(
        *(f"_right_{key}" for key in keys)
    )


def _prepare_lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt: Sequence[str],
    lookup_rows: int | None,
    crowded: bool = False,
) -> tuple[DataFrame, DataFrame, Sequence[str]]:
    """Choose a broadcast or salted sort-merge join, and return both prepared sides and the join keys."""
    if can_broadcast(
        facts.sparkSession, lookup.count() if lookup_rows is None else lookup_rows
    ):
        return facts, F.broadcast(lookup), keys
    if facts.isStreaming:
        facts = facts.withColumn("_tile", F.pmod(F.hash(*salt), _STREAM_SALT_BUCKETS))
        lookup = lookup.withColumn(
            "_tile", F.expr(f"explode(sequence(0, {_STREAM_SALT_BUCKETS - 1}))")
        )
        return facts, lookup.hint("merge"), [*keys, "_tile"]
    key_counts = facts.groupBy(*keys).count()
    if crowded:
        weights = (
            lookup.groupBy(*keys)
            .agg((F.count("*") / _COMPARISONS_PER_FACT).alias("_weight"))
            .where("_weight > 1")
        )
        key_counts = key_counts.join(weights, list(keys), "left").selectExpr(
            *keys, "count * coalesce(_weight, 1) AS count"
        )
    facts, lookup, keys = salt_skewed_keys(
        facts, lookup, key_counts, by=salt, tile_rows=_FACTS_PER_TILE
    )
    return facts, lookup.hint("merge"), keys


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    salt: Sequence[str],
    condition: Column | None = None,
    how: str = "inner",
    lookup_rows: int | None = None,
    crowded: bool = False,
) -> DataFrame:
    """Join a large fact table to a narrow lookup table that has few, heavily used keys.

    The lookup table is broadcast if it is small. It is counted unless ``lookup_rows`` gives an upper bound.
    Otherwise, hot keys are salted with a hash of the facts' ``salt`` columns, and only their lookup rows are
    replicated. Set ``crowded`` if the lookup table may have many rows per key, so skew detection counts those too.
    """
    return _join(
        *_prepare_lookup_join(facts, lookup, keys, salt, lookup_rows, crowded),
        condition,
        how,
    ).drop("_tile")


def with_lookup_flag(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    flag_col: str,
    *,
    salt: Sequence[str],
    condition: Column,
    lookup_rows: int | None = None,
) -> DataFrame:
    """Like :func:`lookup_join`, but only add a boolean column indicating whether each fact row has a match.

    ``condition`` must reference the fact table's columns with ``Column.outer``.
    """
    facts, lookup, keys = _prepare_lookup_join(facts, lookup, keys, salt, lookup_rows)
    # Alias the keys: if an outer reference's name appears anywhere in the lookup table's plan, Spark resolves it there.
    left_keys = {f"_left_{key}": F.col(key) for key in keys}
    key_predicates = (
        F.col(f"_left_{key}").outer() == F.col(f"_right_{key}") for key in keys
    )
    matches = _prefix_right_keys(lookup, keys).where(
        reduce(operator.and_, key_predicates, condition)
    )
    return (
        facts.withColumns(left_keys)
        .withColumn(flag_col, matches.exists())
        .drop("_tile", *left_keys)
    )


def salt_skewed_keys(
    skewed: DataFrame,
    replicated: DataFrame,
    key_counts: DataFrame,
    *,
    by: Sequence[str],
    tile_rows: int,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys on both sides of a join, and return both sides and the resulting join keys.

    ``key_counts`` has the key columns and the ``count`` of each key's rows in ``skewed``. A hot key's rows are hashed
    on the ``by`` columns into salt buckets of about ``tile_rows``. Its rows in ``replicated`` are copied to each bucket.
    """
    keys = [name for name in key_counts.columns if name != "count"]
    hot_keys = key_counts.select(
        *keys, F.ceil(F.col("count") / tile_rows).alias("_tiles")
    ).where("_tiles > 1")
    hot_keys = materialize(hot_keys, "hot-keys")
    if not (n_hot_keys := hot_keys.count()):
        return skewed, replicated, keys
    hot_keys = hot_keys.hint(
        "broadcast" if can_broadcast(skewed.sparkSession, n_hot_keys) else "merge"
    )
    n_buckets = F.coalesce("_tiles", F.lit(1))
    skewed = skewed.join(hot_keys, keys, "left").withColumn(
        "_tile", F.pmod(F.xxhash64(*by), n_buckets)
    )
    replicated = replicated.join(hot_keys, keys, "left").withColumn(
        "_tile", F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    return skewed.drop("_tiles"), replicated.drop("_tiles"), [*keys, "_tile"]


def skew_join(
    skewed: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    *,
    by: Sequence[str],
    tile_rows: int,
    condition: Column | None = None,
    how: str = "inner",
    dealt_rows: int | None = None,
) -> DataFrame:
    """Join two tables of any size, where the first may be heavily skewed on the join key.

    The cost of a hot key can grow with the product of its row counts on both sides while its size in bytes stays below
    the AQE skew threshold, so hot keys are salted with :func:`salt_skewed_keys`. If ``skewed`` is small and has only
    fixed-width columns, an inner join broadcasts it instead and preserves the partitioning of ``other``. Pass the row
    count of ``skewed`` as ``dealt_rows`` to avoid counting it for the broadcast check.
    """
    spark = skewed.sparkSession
    is_fixed_width = all(
        isinstance(field.dataType, _FIXED_WIDTH_TYPES) for field in skewed.schema
    )
    if (
        how == "inner"
        and is_fixed_width
        and can_broadcast(spark, skewed.count() if dealt_rows is None else dealt_rows)
    ):
        return _join(other, F.broadcast(skewed), keys, condition, how)
    skewed, other, join_keys = salt_skewed_keys(
        skewed, other, skewed.groupBy(*keys).count(), by=by, tile_rows=tile_rows
    )
    skewed, other = (
        side.repartition(default_partitions(spark), *join_keys)
        for side in (skewed, other)
    )
    return _join(skewed, other.hint("merge"), join_keys, condition, how).drop("_tile")
