"""Orbit propagation: builds the state and subpoint tables that every forecast starts from.

An *orbit table* has the columns in :data:`skypass.columns.ELEMENT_COLS`. Any other columns are copied to every
sample, so select only those that are needed. For the same reason, ``state`` selects the state columns to compute.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skypass.columns import ELEMENT_COLS, RECORD_KEY_COLS, STATE_COLS
from skypass.functions.scalars import clamp
from skypass.operators import deep_space as deep_space_model
from skypass.operators import near_earth
from skypass.operators.drift import deep_space_bounds, near_earth_bounds
from skypass.operators.geodesy import with_geodetic
from skypass.operators.joins import lookup_join
from skypass.operators.partitioning import estimate_partitions, repartition_by_key
from skypass.operators.timegrid import (
    BLOCK_TICKS,
    SPAN,
    TimeGrid,
    explode_ticks,
    grid_spans,
    spread_spans,
    with_span,
    with_whole_grid,
)

Transform = Callable[[DataFrame], DataFrame]

_INSTANTS_PER_BLOCK = 512
_ELEMENTS_TO_DROP = [name for name in ELEMENT_COLS if name != "epoch"]


def prepare_orbits(orbits: DataFrame, covered_only: bool = False) -> DataFrame:
    """Replace the orbital elements with the near-Earth model's coefficients."""
    return near_earth.with_coefficients(
        orbits.drop(deep_space_model.RESONANCE), covered_only
    ).drop(*_ELEMENTS_TO_DROP)


def prepare_deep_space_spans(spans: DataFrame) -> DataFrame:
    """Split deep-space spans by leg and replace the orbital elements with the deep-space model's coefficients."""
    return deep_space_model.with_coefficients(spans).drop(*_ELEMENTS_TO_DROP)


def split_by_model(orbits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split orbits into near-Earth and deep-space DataFrames, each with a ``model`` column."""
    labelled_df = orbits if "model" in orbits.columns else near_earth.with_model(orbits)
    return labelled_df.where("model = 'near_earth'"), labelled_df.where(
        "model = 'deep_space'"
    )


def filter_successful(states: DataFrame) -> DataFrame:
    """Keep the samples that propagated without error, dropping ``error`` and ``tsince_min``."""
    return states.where(f"error = {near_earth.OK}").drop("error", "tsince_min")


def _identity(spans: DataFrame) -> DataFrame:
    return spans


def deep_space_states(
    spans: DataFrame, state: Sequence[str] = STATE_COLS, deal: Transform = _identity
) -> DataFrame:
    """Like :func:`propagate_spans`, for a table of deep-space orbits."""
    return deep_space_model.with_state(
        explode_ticks(deal(prepare_deep_space_spans(spans))), state
    ).drop("epoch")


def propagate_spans(
    spans: DataFrame,
    covered_only: bool = False,
    deep_space: bool = False,
    state: Sequence[str] = STATE_COLS,
    deal: Transform = _identity,
) -> DataFrame:
    """Compute each orbit's state at every tick of its span. ``covered_only`` skips orbits that always fail.

    Deep-space orbits get error 100 by default. With ``deep_space`` they use their own model, and each row has a
    ``model`` column. Resonance is integrated once per span, so pass long spans unsplit and let the ``deal`` transform
    split and repartition them after integration.
    """
    if deep_space:
        near_df, deep_df = split_by_model(spans)
        return propagate_spans(near_df, covered_only, False, state, deal).unionByName(
            deep_space_states(deep_df, state, deal)
        )
    return near_earth.with_state(
        explode_ticks(prepare_orbits(deal(spans), covered_only)), state
    ).drop("epoch")


def span_ground_track(
    spans: DataFrame,
    deep_space: bool = False,
    state: Sequence[str] = STATE_COLS,
    deal: Transform = _identity,
) -> DataFrame:
    """Return the successful samples of :func:`propagate_spans` with their subpoints."""
    return with_geodetic(
        filter_successful(propagate_spans(spans, True, deep_space, state, deal))
    )


def partition_in_two_stages(
    spans: DataFrame, key: Sequence[str], partitions: int | None = None
) -> tuple[DataFrame, Transform]:
    """Repartition spans of any length by key, leaving them unsplit for the integrator.

    Also returns the ``deal`` transform, which then splits them into blocks and repartitions those.
    """
    partitions = partitions or estimate_partitions(
        spans, F.expr("end_tick - first_tick")
    )
    return repartition_by_key(spans, key), partial(
        spread_spans, key=key, partitions=partitions
    )


def partition_grid(
    orbits: DataFrame,
    grid: TimeGrid,
    key: Sequence[str],
    partitions: int | None,
    deep_space: bool,
) -> tuple[DataFrame, Transform]:
    """Return the ``spans`` and ``deal`` arguments for :func:`propagate_spans` that cover the full grid per orbit."""
    if deep_space and grid.n_ticks > BLOCK_TICKS:
        return partition_in_two_stages(with_whole_grid(orbits, grid), key, partitions)
    return grid_spans(orbits, grid, key, partitions), _identity


def with_resonance(orbits: DataFrame, grid: TimeGrid) -> DataFrame:
    """Add ``model`` and, for deep-space orbits, a ``resonance`` state from which the whole grid can be integrated.

    Persist the result so that a job processing the grid in several runs integrates from the epoch only once.
    """
    near_df, deep_df = split_by_model(orbits)
    nearest_us = clamp(F.unix_micros("epoch"), grid.start_us, grid.end_us)
    deep_df = deep_space_model.resonance_states(
        with_span(repartition_by_key(deep_df, ELEMENT_COLS), nearest_us, 1, 0, 1)
    ).drop(*SPAN)
    return near_df.unionByName(deep_df, allowMissingColumns=True)


def ephemeris(
    orbits: DataFrame,
    grid: TimeGrid,
    key: Sequence[str] = RECORD_KEY_COLS,
    partitions: int | None = None,
    deep_space: bool = False,
    state: Sequence[str] = STATE_COLS,
) -> DataFrame:
    """Return one row per orbit and tick with ``tick``, ``ts``, ``tsince_min``, ``error`` and the TEME state.

    ``key`` identifies an orbit and determines the partitioning. See :func:`propagate_spans` for ``deep_space``.
    """
    spans, distribute_spans = partition_grid(orbits, grid, key, partitions, deep_space)
    return propagate_spans(spans, False, deep_space, state, distribute_spans)


def trajectory(
    orbits: DataFrame,
    grid: TimeGrid,
    key: Sequence[str] = RECORD_KEY_COLS,
    partitions: int | None = None,
    state: Sequence[str] = STATE_COLS,
) -> DataFrame:
    """Return the successful near-Earth samples of :func:`ephemeris`."""
    return filter_successful(
        propagate_spans(
            grid_spans(orbits, grid, key, partitions), covered_only=True, state=state
        )
    )


def ground_track(
    orbits: DataFrame,
    grid: TimeGrid,
    key: Sequence[str] = RECORD_KEY_COLS,
    partitions: int | None = None,
    deep_space: bool = False,
    state: Sequence[str] = STATE_COLS,
) -> DataFrame:
    """Return the successful samples of :func:`ephemeris` with their subpoints."""
    spans, distribute_spans = partition_grid(orbits, grid, key, partitions, deep_space)
    return span_ground_track(spans, deep_space, state, distribute_spans)


def deep_space_ephemeris(
    orbits: DataFrame,
    grid: TimeGrid,
    key: Sequence[str] = RECORD_KEY_COLS,
    partitions: int | None = None,
    state: Sequence[str] = STATE_COLS,
) -> DataFrame:
    """Like :func:`ephemeris`, for a table of deep-space orbits."""
    spans, distribute_spans = partition_grid(
        orbits, grid, key, partitions, deep_space=True
    )
    return deep_space_states(spans, state, distribute_spans)


def states_at(samples: DataFrame) -> DataFrame:
    """Add ``tsince_min``, ``error`` and the near-Earth state to rows that each have an orbit and a timestamp ``ts``."""
    return near_earth.with_state(near_earth.with_coefficients(samples))


def _evaluate_legs(
    legs: DataFrame,
    expand: Transform,
    near_model: Transform,
    deep_model: Transform | None,
) -> DataFrame:
    near_df, deep_df = (df.drop("model") for df in split_by_model(legs))
    samples = near_model(
        expand(prepare_orbits(near_df, covered_only=True).drop("leg_no"))
    )
    if deep_model:
        deep_df = deep_space_model.with_leg_coefficients(deep_df).drop(
            "leg_no", *_ELEMENTS_TO_DROP
        )
        samples = samples.unionByName(deep_model(expand(deep_df)))
    return samples.drop("epoch")


def propagate_legs(
    legs: DataFrame, expand: Transform, deep_space: bool = True
) -> DataFrame:
    """Compute states at irregular timestamps using each orbit's model. Orbits that always fail produce no rows.

    Each input row has an orbit and a ``leg_no`` from :func:`skypass.operators.deep_space.timestamp_to_leg`. ``expand``
    turns it into any number of rows with a ``ts`` in that leg. Coefficients and resonance are computed once per input
    row, before expansion.
    """
    return _evaluate_legs(
        legs,
        expand,
        near_earth.with_state,
        deep_space_model.with_state if deep_space else None,
    )


def leg_bounds(legs: DataFrame, expand: Transform) -> DataFrame:
    """Like :func:`propagate_legs`, but return positions and the bounds from :mod:`skypass.operators.drift`."""
    return _evaluate_legs(legs, expand, near_earth_bounds, deep_space_bounds)


def prepare_orbits_at(
    orbits: DataFrame, times: DataFrame, key: Sequence[str], samples_each: int = 1
) -> DataFrame:
    """Pair the near-Earth orbits from :func:`prepare_orbits` with each distinct ``instant`` in ``times``.

    The instants may be irregularly spaced. They are hashed into blocks of a few hundred and joined to the orbits on
    ``block_no``. The result is partitioned by ``key`` and ``block_no``, with tasks sized for ``samples_each`` samples
    per row.
    """
    instants = times.select("instant").dropna().distinct()
    n_instants = instants.count()
    n_blocks = max(math.ceil(n_instants / _INSTANTS_PER_BLOCK), 1)
    block_no = F.pmod(F.hash("instant"), n_blocks).alias("block_no")
    blocks = instants.groupBy(block_no).agg(F.collect_list("instant").alias("instants"))

    orbit_blocks = orbits.withColumn(
        "block_no", F.expr(f"explode(sequence(0, {n_blocks - 1}))")
    )
    orbit_blocks = repartition_by_key(
        orbit_blocks,
        [*key, "block_no"],
        estimate_partitions(orbits, n_instants * samples_each),
    )
    orbit_blocks = lookup_join(
        orbit_blocks, blocks, ["block_no"], salt=key, lookup_rows=n_instants
    )
    return (
        prepare_orbits(orbit_blocks, covered_only=True)
        .withColumn("instant", F.explode("instants"))
        .drop("instants")
    )


def ephemeris_at(
    orbits: DataFrame,
    times: DataFrame,
    key: Sequence[str] = RECORD_KEY_COLS,
    state: Sequence[str] = STATE_COLS,
) -> DataFrame:
    """Compute the near-Earth orbits' states at each distinct ``instant`` in ``times``, which is returned as ``ts``."""
    samples = prepare_orbits_at(orbits, times, key).withColumnRenamed("instant", "ts")
    return near_earth.with_state(samples, state).drop("epoch")
