"""Precomputed orbit segments for multi-pass searches.

A *stretch* is a range of one orbit's ticks with a unique ID. It has a bounded length and lies within one leg of the
resonance integrator. Each stretch is materialized with its model coefficients, so a pass only specifies which
timestamps to sample from which stretch. Decoding and integration are not repeated, and the query plan of a pass
contains only the time-dependent part of each model.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skypass.columns import ELEMENT_COLS, POSITION_COLS, STATE_COLS
from skypass.functions.time import MICROS_PER_SECOND
from skypass.operators import deep_space as deep_space_model
from skypass.operators import near_earth
from skypass.operators.drift import deep_space_bounds, near_earth_bounds
from skypass.operators.ephemeris import (
    Transform,
    prepare_deep_space_spans,
    prepare_orbits,
    split_by_model,
)
from skypass.operators.equations import restore_working_columns
from skypass.operators.geodesy import with_geodetic
from skypass.operators.partitioning import estimate_partitions, repartition_by_key
from skypass.operators.timegrid import TimeGrid, with_whole_grid
from skypass.sources.scratch import materialize

_STATE_FUNCTIONS = {
    "near_earth": near_earth.with_state,
    "deep_space": deep_space_model.with_state,
}
_BOUND_FUNCTIONS = {"near_earth": near_earth_bounds, "deep_space": deep_space_bounds}

MAX_STRETCH_TICKS = 1 << 19

_EARTH_ROTATION_DEG_S = 0.0041781

# Earth's flattening makes the subpoint's latitude change up to 0.7% faster than the direction to the satellite.
_FLATTENING_FACTOR = 1.007

# Upper bound on the subpoint speed of any real orbit.
_MAX_GROUND_SPEED_DEG_S = 0.11

# Maximum subpoint displacement within ``reach_us``, while the direction to the satellite rotates by ``turn_rad``.
GROUND_REACH_DEG = f"degrees(turn_rad) * {_FLATTENING_FACTOR} + reach_us * {_EARTH_ROTATION_DEG_S / MICROS_PER_SECOND}"


def search_radius_deg(grid: TimeGrid, block_size: int) -> float:
    """Return the box search radius around a block's midpoint. A block that may exceed it remains a candidate."""
    return _MAX_GROUND_SPEED_DEG_S * block_size * grid.step_us / 2 / MICROS_PER_SECOND


def to_candidate_blocks(index_df: DataFrame) -> DataFrame:
    """Convert each stretch in an index to a single candidate block."""
    return index_df.selectExpr(
        "stretch", "array(first_tick) AS blocks", "end_tick - first_tick AS open_size"
    )


def split_blocks(df: DataFrame, block_size: int) -> DataFrame:
    """Split each stretch's ``blocks`` of ``open_size`` ticks into one row per ``block`` with ``n_ticks <= block_size``.

    If the input has an ``offsets`` array instead of ``open_size``, emit only the blocks that start at those tick
    offsets within their parent block.
    """
    parents = df.selectExpr("* EXCEPT (blocks)", "explode(blocks) AS parent")
    if "offsets" in df.columns:
        offsets_df = parents.selectExpr(
            "* EXCEPT (offsets)", "explode(offsets) AS _offset"
        )
        blocks = offsets_df.selectExpr(
            "* EXCEPT (parent, _offset)", "parent + _offset AS block"
        )
    else:
        starts_expr = f"explode(sequence(parent, least(parent + open_size, end_tick) - 1, {block_size})) AS block"
        blocks = parents.selectExpr("* EXCEPT (parent, open_size)", starts_expr)
    return blocks.selectExpr("*", f"least({block_size}, end_tick - block) AS n_ticks")


def max_split_blocks(df: DataFrame, block_size: int) -> str:
    """Return a SQL expression for the maximum number of rows :func:`split_blocks` emits per input row."""
    return "size(blocks) * " + (
        "size(offsets)"
        if "offsets" in df.columns
        else f"ceil(open_size / {block_size})"
    )


def get_passthrough_columns(df: DataFrame) -> list[str]:
    """Return the columns that :func:`split_blocks` passes through unchanged."""
    return [
        name for name in df.columns if name not in ("blocks", "open_size", "offsets")
    ]


@dataclass(frozen=True)
class StretchIndex:
    """The materialized stretches of an orbit table.

    ``index`` has ``stretch``, ``first_tick``, ``end_tick`` and the ``labels``: ``model`` and the orbits' label columns.
    """

    grid: TimeGrid
    labels: Sequence[str]
    index: DataFrame
    by_model: Mapping[str, DataFrame]
    partitions: int | None
    together: Sequence[str] = ()

    @classmethod
    def of(
        cls,
        orbits: DataFrame,
        grid: TimeGrid,
        partitions: int | None = None,
        deep_space: bool = True,
        split_ticks: int = MAX_STRETCH_TICKS,
    ) -> Self:
        """Build and materialize the stretches of an orbit table, splitting at every multiple of ``split_ticks``.

        Each pass uses ``partitions`` tasks per model, or a number estimated from its workload if unset. If
        ``deep_space`` is false, all orbits use the near-Earth model.
        """
        orbit_labels = [
            name
            for name in orbits.columns
            if name not in (*ELEMENT_COLS, "model", deep_space_model.RESONANCE)
        ]
        labels = [*orbit_labels, "model"]
        spans = repartition_by_key(
            with_whole_grid(orbits, grid), [*orbit_labels, "epoch"]
        )
        if deep_space:
            near_df, deep_df = split_by_model(spans)
            model_dfs = {
                "near_earth": prepare_orbits(near_df),
                "deep_space": prepare_deep_space_spans(deep_df),
            }
        else:
            model_dfs = {
                "near_earth": prepare_orbits(
                    spans.withColumn("model", F.lit("near_earth"))
                )
            }
        model_dfs = {
            model: model_df.drop("start_us", "step_us")
            for model, model_df in model_dfs.items()
        }

        df = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            model_dfs.values(),
        )
        for size in dict.fromkeys([split_ticks, MAX_STRETCH_TICKS]):
            df = df.selectExpr(
                "*",
                f"explode(sequence(first_tick div {size}, (end_tick - 1) div {size})) AS _part",
            )
            bounds = (
                f"greatest(first_tick, _part * {size})",
                f"least(end_tick, (_part + 1) * {size})",
            )
            df = df.withColumns(
                {"first_tick": F.expr(bounds[0]), "end_tick": F.expr(bounds[1])}
            ).drop("_part")
        stretches = materialize(
            df.withColumn("stretch", F.monotonically_increasing_id()),
            "stretches",
            adaptive=False,
        )

        used_models = sorted(
            stretches.agg(F.collect_set("model")).first()[0] or ["near_earth"]
        )
        by_model = {
            m: restore_working_columns(
                stretches.where(F.col("model") == m), ["stretch", *model_dfs[m].columns]
            )
            for m in used_models
        }
        return cls(
            grid,
            labels,
            stretches.select("stretch", "first_tick", "end_tick", *labels),
            by_model,
            partitions,
        )

    def between(self, first_tick: int, end_tick: int) -> Self:
        """Return a copy filtered to the stretches that start in ``[first_tick, end_tick)``."""
        in_range = F.col("first_tick").between(first_tick, end_tick - 1)
        by_model = {
            model: model_df.where(in_range) for model, model_df in self.by_model.items()
        }
        return replace(self, index=self.index.where(in_range), by_model=by_model)

    def kept_together(self, key: Sequence[str]) -> Self:
        """Return a copy that partitions labelled states by ``key``, so grouping by those labels needs no shuffle."""
        return replace(self, together=key)

    def _sampled(
        self,
        requests: DataFrame,
        n_samples: str,
        expand: Transform,
        models: Mapping[str, Transform],
        labelled: bool,
    ) -> DataFrame:
        partitions = self.partitions or estimate_partitions(requests, F.expr(n_samples))
        requests = requests.repartition(partitions, "stretch")
        results = []
        for model, model_df in self.by_model.items():
            model_df = (
                model_df if labelled else model_df.drop(*self.labels)
            ).repartition(partitions, "stretch")
            joined = requests.join(model_df.hint("shuffle_hash"), "stretch")
            expanded = expand(
                repartition_by_key(joined, self.together, partitions)
                if labelled and self.together
                else joined
            )
            results.append(
                models[model](expanded.drop("first_tick", "end_tick")).drop("epoch")
            )
        return reduce(DataFrame.unionByName, results)

    def states(
        self,
        requests: DataFrame,
        n_samples: str,
        expand: Transform,
        state: Sequence[str] = STATE_COLS,
        labelled: bool = True,
    ) -> DataFrame:
        """Compute states at the requested timestamps. ``n_samples`` is a SQL expression for the count per request.

        ``requests`` is joined to the stretches on ``stretch``. ``expand`` then replaces each joined row with rows whose
        ``ts`` lies between the stretch's first and last tick.
        """
        models = {
            model: partial(with_state, state=state)
            for model, with_state in _STATE_FUNCTIONS.items()
        }
        return self._sampled(requests, n_samples, expand, models, labelled)

    def whole(self) -> DataFrame:
        """Return each stretch as a single candidate block, as input for :meth:`middles`."""
        return to_candidate_blocks(self.index)

    def middles(self, candidates: DataFrame, block_size: int) -> DataFrame:
        """Split each stretch's ``blocks`` of ``open_size`` ticks into blocks of ``block_size`` and sample the midpoints.

        Each output row has the passthrough columns, ``block`` (its first tick), ``n_ticks``, the subpoint at the
        midpoint, ``always_fails`` and ``reach_deg``. Unless the block always fails, ``reach_deg`` bounds the distance
        from that subpoint over all its ticks, and is 180 if propagation might fail at any of them.
        """
        start_us = self.grid.start_us
        step_us = self.grid.step_us
        n_blocks = max_split_blocks(candidates, block_size)

        def expand_to_midpoints(df: DataFrame) -> DataFrame:
            return split_blocks(df, block_size).selectExpr(
                "*",
                f"((n_ticks - 1) * {step_us}L + 1) div 2 AS reach_us",
                f"timestamp_micros({start_us}L + block * {step_us}L + reach_us) AS ts",
            )

        if block_size == 1:
            samples = self.states(
                candidates, n_blocks, expand_to_midpoints, POSITION_COLS, labelled=False
            )
            result_exprs = (
                f"error != {near_earth.OK} AS always_fails",
                "0d AS reach_deg",
            )
        else:
            samples = self._sampled(
                candidates,
                f"2 * {n_blocks}",
                expand_to_midpoints,
                _BOUND_FUNCTIONS,
                False,
            )
            permanent_errors = (
                near_earth.NO_MEAN_MOTION,
                near_earth.NEEDS_DEEP_SPACE_MODEL,
            )
            result_exprs = (
                f"error IN {permanent_errors} OR NOT may_work AS always_fails",
                f"if(surely_works, {GROUND_REACH_DEG}, 180) AS reach_deg",
            )
        block_cols = *get_passthrough_columns(candidates), "block", "n_ticks"
        return with_geodetic(samples).selectExpr(
            *block_cols, "lat_deg", "lon_deg", *result_exprs
        )
