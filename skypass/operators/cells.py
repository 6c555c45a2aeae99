"""Cubic cells and spherical shells, which turn a proximity search into an equi-join followed by an exact filter."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skypass.functions.earth import WGS72_RADIUS_KM
from skypass.functions.scalars import clamp
from skypass.functions.vectors import Vector, dot
from skypass.operators.equations import filter_without_pushdown
from skypass.operators.joins import salt_skewed_keys

_MAX_CELL_INDEX = 1e15
_MAX_SHELL_RADIUS_KM = 1e30
_ROUNDING_MARGIN = 1 + 1e-6

# Buckets with more objects than this are salted. They are detected by sampling one in ``_SAMPLING_INTERVAL`` objects.
_OBJECTS_PER_TILE = 2048
_SAMPLING_INTERVAL = 32

# A bucket that is subdivided may hold this many times more objects, since few of them end up paired.
_SPLIT_BUCKET_WEIGHT = 4

# Lets two tables that are co-partitioned on a subset of their join keys be joined without another shuffle.
COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

# Bits per axis in a quantized position, and the number of quantization steps per distance limit.
_SPOT_BITS, _STEPS_PER_LIMIT = 8, 10
QUANTIZED_POSITION_BITS = 3 * _SPOT_BITS


def _index(coordinate: Column, size: float) -> Column:
    return F.floor(clamp(coordinate * (1 / size), -_MAX_CELL_INDEX, _MAX_CELL_INDEX))


def get_cell_id(point: Vector, size: float) -> Column:
    """Return the hashed id of the cell that contains a point."""
    return F.xxhash64(*(_index(coordinate, size) for coordinate in point))


def quantize_position(point: Vector, limit: float) -> Column:
    """Quantize a point to three bytes for :func:`may_be_close`. Values wrap around after about 25 times the limit."""
    steps = (
        _index(coordinate, limit / _STEPS_PER_LIMIT).bitwiseAND((1 << _SPOT_BITS) - 1)
        for coordinate in point
    )
    return sum(F.shiftleft(step, axis * _SPOT_BITS) for axis, step in enumerate(steps))


def may_be_close(position_a: Column | str, position_b: Column | str) -> Column:
    """Check whether two quantized positions may be within their distance limit.

    There are no false negatives, and few false positives among nearby points. Higher bits are ignored.
    """
    half, gaps = 1 << (_SPOT_BITS - 1), []
    for shift in range(0, 3 * _SPOT_BITS, _SPOT_BITS):
        diff = (
            F.shiftright(position_a, shift) - F.shiftright(position_b, shift) + half
        ).bitwiseAND(2 * half - 1) - half
        gaps.append(F.greatest(F.abs(diff) - 1, F.lit(0)))
    return dot(gaps, gaps) < (_STEPS_PER_LIMIT + 1) ** 2


def _explode_cell_indexes(
    df: DataFrame, low: Vector, high: Vector, size: float
) -> tuple[DataFrame, list[str]]:
    index_cols = [f"_index{axis}" for axis in range(len(low))]
    for name, start, end in zip(index_cols, low, high, strict=True):
        df = df.withColumn(
            name, F.explode(F.sequence(_index(start, size), _index(end, size)))
        )
    return df, index_cols


def explode_box_cells(
    df: DataFrame, low: Vector, high: Vector, size: float
) -> DataFrame:
    """Explode each row into one row per ``cell`` that its box intersects."""
    indexed, index_cols = _explode_cell_indexes(df, low, high, size)
    return indexed.withColumn("cell", F.xxhash64(*index_cols)).drop(*index_cols)


def explode_ball_cells(
    df: DataFrame, centre: Vector, radius: Column | float, size: float
) -> DataFrame:
    """Explode each row into one row per ``cell`` that its ball intersects."""
    extent = radius * _ROUNDING_MARGIN
    indexed, index_cols = _explode_cell_indexes(
        df, [c - extent for c in centre], [c + extent for c in centre], size
    )
    gaps = [
        F.greatest(
            F.abs(coordinate - (F.col(name) + 0.5) * size) - size / 2, F.lit(0.0)
        )
        for coordinate, name in zip(centre, index_cols, strict=True)
    ]
    intersecting = filter_without_pushdown(indexed, dot(gaps, gaps) <= extent * extent)
    return intersecting.withColumn("cell", F.xxhash64(*index_cols)).drop(*index_cols)


def get_shell_id(radius_km: Column, thickness_km: float) -> Column:
    """Return the id of the shell containing a radius. Shells are ``thickness_km`` at the surface and widen outwards."""
    return F.floor(
        F.log(clamp(radius_km, WGS72_RADIUS_KM, _MAX_SHELL_RADIUS_KM))
        * (WGS72_RADIUS_KM / thickness_km)
    )


def get_shell_ids_between(
    low_km: Column, high_km: Column, thickness_km: float
) -> Column:
    """Return an array of the ids of the shells that a range of radii intersects."""
    return F.sequence(
        get_shell_id(low_km, thickness_km), get_shell_id(high_km, thickness_km)
    )


def get_bucket_key(cell: Column | str, time: Column | str) -> Column:
    """Hash a cell and a time into one key. Spark radix-sorts a single integer key, which is several times faster.

    Joins on it still compare the times, using a range predicate so that time does not become a second join key.
    """
    return F.xxhash64(cell, time)


def cell_mates(
    positions: DataFrame,
    time: str,
    partitions: int,
    cell: Column | str = "cell",
    divide: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Self-join into pairs ``a`` and ``b`` that share a bucket (``venue``), with the lower ``object_id`` in ``a``.

    A skewed bucket is salted into tiles, each joined to the whole bucket, so its pairs are spread over many tasks.
    Without skew both sides reuse one shuffle. The bucket key is recomputed after the shuffle instead of being shuffled,
    so a ``cell`` that uses only some bits of a column keeps the rows small.

    After the shuffle, ``divide`` may explode each row into rows with a finer cell and time, which pairs must also
    share. Run the join with :data:`COPARTITIONED_JOIN_CONF` to avoid shuffling the exploded rows.
    """
    bucket = get_bucket_key(cell, time)
    tile_rows = _OBJECTS_PER_TILE * (_SPLIT_BUCKET_WEIGHT if divide else 1)
    keyed = positions.withColumn("venue", bucket)
    sample = keyed.where(F.pmod(F.hash("object_id"), _SAMPLING_INTERVAL) == 0)
    bucket_sizes = sample.groupBy("venue").agg(
        (F.count("*") * _SAMPLING_INTERVAL).alias("count")
    )
    *sides, key = salt_skewed_keys(
        keyed, keyed, bucket_sizes, by=["object_id"], tile_rows=tile_rows
    )
    if divide:
        a, b = (
            divide(side.repartition(partitions, *key)).withColumn("_part", bucket)
            for side in sides
        )
        key = ["_part", *key]
    else:
        shuffled = (
            side.drop("venue").repartition(partitions, bucket, *key[1:])
            for side in sides
        )
        a, b = (side.withColumn("venue", bucket) for side in shuffled)
    same_key = " AND ".join(f"a.{name} = b.{name}" for name in key)
    join_condition = f"{same_key} AND a.{time} BETWEEN b.{time} AND b.{time} AND a.object_id < b.object_id"
    return a.alias("a").join(b.alias("b").hint("merge"), F.expr(join_condition))
