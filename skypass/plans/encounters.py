"""Find objects that are close to each other at the ticks of a time grid, comparing only those in the same spatial cell."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skypass.columns import POSITION_COLS
from skypass.functions.vectors import norm, vector
from skypass.operators import near_earth
from skypass.operators.cells import (
    QUANTIZED_POSITION_BITS,
    cell_mates,
    explode_box_cells,
    may_be_close,
    quantize_position,
)
from skypass.operators.copies import PAIR, pairs_with_copies
from skypass.operators.ephemeris import prepare_orbits, trajectory
from skypass.operators.partitioning import estimate_partitions, repartition_by_key
from skypass.operators.timegrid import BLOCK_TICKS, TimeGrid
from skypass.operators.versions import OBJECT_KEY
from skypass.plans import standard
from skypass.sources.scratch import materialize

# Cell size as a multiple of the distance threshold. At this size, about one position in six is replicated to a second cell.
_CELL_SIZE_FACTOR = 20

# Bit layout of the packed `mark` column, high to low: tick offset within its block, truncated cell ID, quantized position.
_CELL_BITS = 24
_TICK_SHIFT = _CELL_BITS + QUANTIZED_POSITION_BITS


def _find_candidate_pairs(
    orbits: DataFrame, grid: TimeGrid, max_distance_km: float
) -> DataFrame:
    """Return candidate pairs with arrays of the ``ticks`` at which they may be within the distance threshold.

    Each position is replicated to every cell within half the threshold. It is bit-packed into a single 64-bit ``mark``
    to keep shuffle rows small. Collisions between truncated cell IDs only add false positives.
    """
    num_partitions = estimate_partitions(orbits, 2 * grid.n_ticks)
    cell_size_km = _CELL_SIZE_FACTOR * max_distance_km
    buffer_km = 0.501 * max_distance_km
    quantized_position = quantize_position(
        vector(POSITION_COLS), max_distance_km
    ).alias("spot")
    positions = trajectory(
        orbits, grid, OBJECT_KEY, num_partitions, POSITION_COLS
    ).select("object_id", "tick", quantized_position, *POSITION_COLS)
    low, high = (
        [coordinate + offset for coordinate in vector(POSITION_COLS)]
        for offset in (-buffer_km, buffer_km)
    )
    cell_bits_sql = (
        f"shiftleft(cell & {(1 << _CELL_BITS) - 1}, {QUANTIZED_POSITION_BITS})"
    )
    packed_positions = explode_box_cells(positions, low, high, cell_size_km).selectExpr(
        f"tick div {BLOCK_TICKS} AS block_no",
        f"shiftleft(tick % {BLOCK_TICKS}, {_TICK_SHIFT}) | {cell_bits_sql} | spot AS mark",
        "object_id",
    )
    same_cell_pairs = cell_mates(
        packed_positions,
        "block_no",
        num_partitions,
        cell=F.shiftright("mark", QUANTIZED_POSITION_BITS),
    )
    tick_sql = f"a.block_no * {BLOCK_TICKS} + shiftright(a.mark, {_TICK_SHIFT})"
    candidates = same_cell_pairs.where(may_be_close("a.mark", "b.mark")).selectExpr(
        "a.object_id", "b.object_id", "a.block_no", tick_sql
    )
    by_pair_and_block = candidates.toDF(*PAIR, "block_no", "tick").groupBy(
        *PAIR, "block_no"
    )
    return materialize(
        by_pair_and_block.agg(F.collect_set("tick").alias("ticks")), "close-candidates"
    )


def _refine_candidate_pairs(
    orbits: DataFrame, grid: TimeGrid, max_distance_km: float
) -> DataFrame:
    """Filter candidate pairs by exact distance, re-propagating both objects of each pair in the same task."""
    candidates = _find_candidate_pairs(orbits, grid, max_distance_km)
    key_cols = [*PAIR, "block_no"]
    pair_orbits = candidates.withColumn("object_id", F.explode(F.array(*PAIR))).join(
        orbits.hint("merge"), "object_id"
    )
    pair_orbits = repartition_by_key(
        pair_orbits, key_cols, estimate_partitions(candidates, 2 * F.size("ticks"))
    )
    samples = prepare_orbits(pair_orbits).selectExpr(
        "* EXCEPT (ticks)", "explode(ticks) AS tick"
    )
    states = near_earth.with_state(
        samples.withColumn("ts", grid.ts(F.col("tick"))), POSITION_COLS
    )
    position_deltas = (
        F.expr(f"sum(if(object_id = object_a, {name}, -{name})) AS {name}")
        for name in POSITION_COLS
    )
    distances = (
        states.groupBy("tick", *key_cols)
        .agg(*position_deltas)
        .withColumn("distance_km", norm(vector(POSITION_COLS)))
    )
    close_samples = distances.where(F.col("distance_km") <= max_distance_km)
    return close_samples.groupBy(*PAIR).agg(
        F.count("*").alias("n_ticks"),
        F.min("distance_km").alias("min_distance_km"),
        grid.ts(F.min("tick")).alias("first_ts"),
        grid.ts(F.max("tick")).alias("last_ts"),
    )


def find_close_pairs(
    orbits: DataFrame, grid: TimeGrid, max_distance_km: float
) -> DataFrame:
    """Return object pairs within ``max_distance_km`` at any tick, with tick count, minimum distance and first and last timestamps."""
    return pairs_with_copies(
        orbits,
        lambda distinct_orbits: _refine_candidate_pairs(
            distinct_orbits, grid, max_distance_km
        ),
    )


def close_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find object pairs, such as formation flyers, that are within 10 km of each other at any one-minute tick of the day."""
    return find_close_pairs(
        standard.load_object_orbits(spark, data_dir),
        standard.DAY_PLAN,
        max_distance_km=10,
    )
