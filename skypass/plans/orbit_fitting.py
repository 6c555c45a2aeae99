"""Differential correction: fit each object's orbital elements to its measured fixes.

The model is evaluated at every fix with the current elements and with each parameter perturbed, which gives residuals
and a finite-difference Jacobian. The normal equations are sums over fixes, so Spark computes them as an ordinary
aggregation and a skewed object with very many fixes does not overload one task. Every other object is processed within
a single task, so its Jacobian is neither materialized nor shuffled. Python only solves one small system per object.

Each object is fitted twice in parallel. The *trial* fit holds out a fifth of the fixes to validate that fitting helps.
The full fit uses all fixes and produces the output elements. All reported metrics come from evaluating the model itself.
"""

from collections.abc import Sequence
from functools import cache, reduce
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skypass.columns import ELEMENT_COLS, POSITION_COLS, STATE_COLS, VELOCITY_COLS
from skypass.functions.vectors import (
    Vector,
    cross,
    dot,
    alias_components,
    norm,
    unit,
    vector,
)
from skypass.operators.deep_space import timestamp_to_leg
from skypass.operators.ephemeris import propagate_legs, filter_successful
from skypass.operators.fixes import MEASURED, to_inertial_frame, miss_km, usable_fixes
from skypass.operators.joins import can_broadcast, lookup_join
from skypass.operators.near_earth import with_model
from skypass.operators.partitioning import estimate_partitions, repartition_by_key
from skypass.operators.versions import OBJECT_KEY, get_current_versions
from skypass.sources.scratch import AppendableTable, materialize, temporary_tables
from skypass.sources.tables import read_table

MIN_FIXES = 5

_FIT_KEY = ["object_id", "is_trial"]

# The fit parameters, which are nonsingular for circular and equatorial orbits, and the prior uncertainty of each.
# Corrections are expressed in these units and regularized, which keeps a fit to a short arc from diverging.
_PRIORS = {
    "longitude_rad": 1e-3,
    "motion_rev_day": 1e-4,
    "eccentricity_cos": 1e-4,
    "eccentricity_sin": 1e-4,
    "inclination_cos_rad": 1e-4,
    "inclination_sin_rad": 1e-4,
    "bstar": 1e-4,
}
_PARAMETER_INDICES = range(len(_PRIORS))
_FINITE_DIFFERENCE_STEP = 0.05

# The cost of one fix in grid samples, and the number of fixes that share one set of model coefficients.
_PROPAGATIONS_PER_FIX = 3 * (len(_PRIORS) + 1)
_FIXES_PER_CHUNK = 128

# An object with more fixes than this is treated as skewed (``is_crowded``) and split across several tasks.
_MOST_FIXES_IN_A_TASK = 50_000

_RADIAL_COLS = ("up_x", "up_y", "up_z")
_CROSS_TRACK_COLS = ("across_x", "across_y", "across_z")

# The assumed measurement noise of a fix, and the outlier cutoff as a multiple of the object's median miss distance.
_NOISE_KM = 0.3
_OUTLIER_MEDIAN_FACTOR = 5

# An improvement of this many times the residual variance (five standard deviations) overrides the priors.
_MIN_SIGNIFICANT_IMPROVEMENT = 25

_HOLDOUT_FRACTION = 0.2

# A fit has converged when its next step would move the orbit by less than this distance or this fraction of its miss
# distance, or when its last step improved the miss distance by less than that fraction.
_TOLERANCE_KM, _TOLERANCE_SHARE = 0.02, 0.1


def _apply_correction(deltas: Sequence[Column]) -> dict[str, Column]:
    """Return the element columns after applying a correction expressed in units of the priors."""
    scaled = (
        delta * prior for delta, prior in zip(deltas, _PRIORS.values(), strict=True)
    )
    longitude, motion, e_cos, e_sin, i_cos, i_sin, bstar = scaled
    node = F.radians("raan_deg")
    inclination = F.radians("inclination_deg")
    perigee = node + F.radians("arg_perigee_deg")
    e_cos = e_cos + F.col("eccentricity") * F.cos(perigee)
    e_sin = e_sin + F.col("eccentricity") * F.sin(perigee)
    i_cos = i_cos + inclination * F.cos(node)
    i_sin = i_sin + inclination * F.sin(node)
    new_node = F.atan2(i_sin, i_cos)
    new_perigee = F.atan2(e_sin, e_cos)
    return {
        "inclination_deg": F.degrees(F.hypot(i_cos, i_sin)),
        "raan_deg": F.pmod(F.degrees(new_node), 360.0),
        "eccentricity": F.least(F.hypot(e_cos, e_sin), F.lit(0.9999999)),
        "arg_perigee_deg": F.pmod(F.degrees(new_perigee - new_node), 360.0),
        "mean_anomaly_deg": F.pmod(
            F.col("mean_anomaly_deg") + F.degrees(longitude + perigee - new_perigee),
            360.0,
        ),
        "mean_motion_rev_day": F.col("mean_motion_rev_day") + motion,
        "bstar": F.col("bstar") + bstar,
    }


def _chunk_fixes(
    measured: DataFrame, initial_orbits: DataFrame, n_objects: int
) -> DataFrame:
    """Group fixes into small ``fixes`` arrays per object and leg, and flag the holdout set with ``held_out``.

    An object with two or more fixes always has both held-out and training fixes.
    """
    fix_hash = F.xxhash64("fix_id").cast("double")
    holdout_cutoff = (
        F.min(fix_hash) + _HOLDOUT_FRACTION * (F.max(fix_hash) - F.min(fix_hash))
    ).alias("cut")
    object_stats = measured.groupBy("object_id").agg(
        holdout_cutoff, (F.count("*") > _MOST_FIXES_IN_A_TASK).alias("is_crowded")
    )
    objects = initial_orbits.select("object_id", "epoch").join(
        object_stats, "object_id"
    )
    fixes = lookup_join(
        measured, objects, OBJECT_KEY, salt=["fix_id"], lookup_rows=n_objects
    )
    fixes = fixes.withColumns(
        {"leg_no": timestamp_to_leg("ts"), "held_out": fix_hash <= F.col("cut")}
    )

    leg_key = ["object_id", "leg_no"]
    multi_chunk_legs = (
        fixes.groupBy(*leg_key)
        .agg(F.ceil(F.count("*") / _FIXES_PER_CHUNK).alias("n"))
        .where("n > 1")
    )
    fixes = lookup_join(fixes, multi_chunk_legs, leg_key, salt=["fix_id"], how="left")
    chunks = fixes.groupBy(
        *leg_key,
        F.xxhash64(*leg_key, F.pmod(F.hash("fix_id"), F.col("n"))).alias("bundle"),
    )
    fix_array = F.collect_list(F.struct("fix_id", "ts", *MEASURED, "held_out")).alias(
        "fixes"
    )
    return materialize(
        chunks.agg(fix_array, F.bool_or("is_crowded").alias("is_crowded")),
        "bundled-fixes",
    )


def _join_fits_by_object(
    chunks: DataFrame, orbits: DataFrame, use_broadcast: bool
) -> DataFrame:
    """Join chunks to their fits, partitioned by object. Broadcasting the fits filters the chunks before the shuffle."""
    n_partitions = estimate_partitions(
        chunks, 2 * F.size("fixes") * _PROPAGATIONS_PER_FIX
    )
    if use_broadcast:
        return repartition_by_key(
            chunks.join(F.broadcast(orbits), "object_id"), OBJECT_KEY, n_partitions
        )
    chunks, orbits = (
        df.repartition(n_partitions, "object_id") for df in (chunks, orbits)
    )
    return chunks.join(orbits.hint("shuffle_hash"), "object_id")


def _join_fits_by_chunk(chunks: DataFrame, orbits: DataFrame) -> DataFrame:
    """Join chunks to their fits, partitioned by chunk so that skewed objects are distributed evenly."""
    joined = lookup_join(chunks, orbits, OBJECT_KEY, salt=["bundle"])
    return repartition_by_key(
        joined,
        ["bundle", "is_trial"],
        estimate_partitions(chunks, 2 * F.size("fixes") * _PROPAGATIONS_PER_FIX),
    )


def _residual() -> Vector:
    """Return measured minus predicted position, with the along-track component as an arc length around the orbit.

    Prediction error is mostly along-track. Measured as an arc, even thousands of kilometres of it are nearly linear in
    the parameters.
    """
    position = vector(POSITION_COLS)
    measured = vector(MEASURED)
    radial = vector(_RADIAL_COLS)
    cross_track = vector(_CROSS_TRACK_COLS)
    along_track = cross(cross_track, radial)
    radial_km = dot(measured, radial)
    along_km = dot(measured, along_track)
    components = (
        F.hypot(radial_km, along_km) - norm(position),
        norm(position) * F.atan2(along_km, radial_km),
        dot(measured, cross_track),
    )
    return [
        dot(components, axes)
        for axes in zip(radial, along_track, cross_track, strict=True)
    ]


def _linearize_residuals(chunks: DataFrame, deep_space: bool) -> DataFrame:
    """Compute the miss distance, residual ``r<axis>`` and derivatives ``d<axis><parameter>`` per fit and fix.

    Fixes where the unperturbed orbit fails to propagate are dropped. Both fits of an object start from the same
    elements, so they share one evaluation at the first step.
    """
    perturbations = [
        F.when(F.col("nudged") == k, _FINITE_DIFFERENCE_STEP).otherwise(0.0)
        for k in _PARAMETER_INDICES
    ]
    chunks = chunks.where("step_no > 0 OR is_trial").drop("is_crowded")
    variants = chunks.withColumn(
        "nudged", F.explode(F.lit([-1, *_PARAMETER_INDICES]))
    ).withColumns(_apply_correction(perturbations))
    states = propagate_legs(
        variants,
        lambda df: df.selectExpr("* EXCEPT (fixes)", "inline(fixes)"),
        deep_space,
    )
    states = filter_successful(states)
    unperturbed = (
        f"sum(if(nudged < 0, {name}, 0)) AS {name}" for name in (*STATE_COLS, *MEASURED)
    )
    derivatives = {
        f"d{c[0]}{k}": f"sum(CASE nudged WHEN {k} THEN {c} WHEN -1 THEN -{c} ELSE 0 END) / {_FINITE_DIFFERENCE_STEP}"
        for k in _PARAMETER_INDICES
        for c in POSITION_COLS
    }
    agg_exprs = [
        f"count(*) = {len(_PRIORS) + 1} AS complete",
        "min(nudged) < 0 AS works",
        *unperturbed,
    ]
    agg_exprs += [f"{expr} AS {name}" for name, expr in derivatives.items()]
    per_fix = states.groupBy("fix_id", "bundle", "step_no", *_FIT_KEY, "held_out").agg(
        *map(F.expr, agg_exprs)
    )
    per_fix = per_fix.where("works")
    position = vector(POSITION_COLS)
    velocity = vector(VELOCITY_COLS)
    with_axes = per_fix.select(
        "*",
        *alias_components(unit(position), _RADIAL_COLS),
        *alias_components(unit(cross(position, velocity)), _CROSS_TRACK_COLS),
    )
    trial_flags = F.expr(
        "explode(if(step_no = 0, array(true, false), array(is_trial)))"
    )
    return with_axes.withColumn("is_trial", trial_flags).select(
        "fix_id",
        "step_no",
        *_FIT_KEY,
        "held_out",
        F.expr("complete AND NOT (is_trial AND held_out) AS used"),
        miss_km().alias("miss_km"),
        *alias_components(_residual(), ("rx", "ry", "rz")),
        *derivatives,
    )


def _solve_normal_equations() -> Column:
    """Solve each row's ``normal`` equations, returning the correction followed by its weighted squared displacement.

    The priors damp every direction in parameter space. Damping is relaxed where the improvement far exceeds the
    residual variance, as after a manoeuvre, which would otherwise take many small steps. The UDF is nested so that it
    is serialized by value.
    """
    n_params = len(_PRIORS)

    @F.pandas_udf("array<double>")
    def solve(
        upper_triangle: pd.Series,
        rhs: pd.Series,
        sum_squares: pd.Series,
        n_used: pd.Series,
    ) -> pd.Series:
        rows, columns = np.triu_indices(n_params)
        normal = np.zeros((len(upper_triangle), n_params, n_params))
        normal[:, rows, columns] = normal[:, columns, rows] = np.nan_to_num(
            np.stack(upper_triangle)
        )
        eigenvalues, eigenvectors = np.linalg.eigh(normal)
        eigenvalues = np.maximum(eigenvalues, 1e-6)
        projected_rhs = np.einsum(
            "nij,ni->nj", eigenvectors, np.nan_to_num(np.stack(rhs))
        )
        improvement = projected_rhs**2 / eigenvalues
        variance = np.fmax(
            (sum_squares.to_numpy() - improvement.sum(axis=1))
            / np.maximum(3 * n_used.to_numpy() - n_params, 1),
            1,
        )
        step_scale = np.maximum(
            eigenvalues / (eigenvalues + 1),
            1
            - _MIN_SIGNIFICANT_IMPROVEMENT * variance[:, None] / (improvement + 1e-30),
        )
        step = step_scale * projected_rhs / eigenvalues
        displacement_sq = (eigenvalues * step**2).sum(axis=1, keepdims=True)
        return pd.Series(
            list(
                np.hstack(
                    [np.einsum("nij,nj->ni", eigenvectors, step), displacement_sq]
                )
            )
        )

    return solve("normal", "right", "squares", "n_used")


def _fit_score(over_clause: str = "") -> Column:
    """Score a fit by its fix count and median miss distances, as an aggregate or a window expression."""
    predicates = {"used_km": "used", "held_out_km": "held_out", "all_km": "true"}
    # An exact median keeps a count per distinct value. Rounding to five digits bounds that state for any number of fixes.
    rounded_km = "exp(rint(ln(miss_km + 1e-9) * 1e5) / 1e5)"
    medians = (
        f"median(if({predicate}, {rounded_km}, NULL)) {over_clause} AS {name}"
        for name, predicate in predicates.items()
    )
    return F.expr(
        f"struct(count(*) {over_clause} AS n_works, {', '.join(medians)}) AS score"
    )


def _steps(scored: DataFrame) -> DataFrame:
    """Return each fit's ``score``, its next ``correction``, and the RMS displacement that this causes at the fixes.

    Fixes are weighted by Tukey's biweight of their miss distance, so outliers and other objects' arcs get zero weight.
    """
    cutoff_km = f"{_OUTLIER_MEDIAN_FACTOR} * greatest(score.used_km, {_NOISE_KM})"
    weight = F.expr(
        f"if(used, pow(greatest(1 - pow(miss_km / ({cutoff_km}), 2), 0) / {_NOISE_KM}, 2), 0)"
    )
    upper_triangle = combinations_with_replacement(_PARAMETER_INDICES, 2)
    normal = ", ".join(
        f"sum(weight * (dx{i} * dx{j} + dy{i} * dy{j} + dz{i} * dz{j}))"
        for i, j in upper_triangle
    )
    rhs = ", ".join(
        f"sum(weight * (dx{i} * rx + dy{i} * ry + dz{i} * rz))"
        for i in _PARAMETER_INDICES
    )
    sum_squares = "sum(weight * (rx * rx + ry * ry + rz * rz)) AS squares"
    totals = "sum(weight) AS weight", sum_squares, "count_if(used) AS n_used"
    equations = (
        scored.withColumn("weight", weight)
        .groupBy(*_FIT_KEY, "score")
        .agg(
            *map(
                F.expr,
                (f"array({normal}) AS normal", f"array({rhs}) AS right", *totals),
            )
        )
    )
    step_km = (
        f"sqrt(coalesce(try_divide(correction[{len(_PRIORS)}], weight), 0)) AS step_km"
    )
    return equations.withColumn("correction", _solve_normal_equations()).selectExpr(
        *_FIT_KEY, "score", "correction", step_km
    )


def _run_fit_iterations(
    initial_orbits: DataFrame, chunks: DataFrame, max_steps: int
) -> DataFrame:
    """Iterate the fits and return the elements at every step, with ``step_no``, ``score`` and the ``goes_on`` flag.

    A fit stops when it converges or when a step makes it worse. Only active fits are re-evaluated, using only the
    models they need. The derivatives of skewed objects are materialized for the duration of one step.
    """
    initial_state = (
        "explode(array(true, false)) AS is_trial",
        "0 AS step_no",
        "0L AS least_works",
        "double('inf') AS best_km",
    )
    fits = AppendableTable(
        initial_orbits.selectExpr("* EXCEPT (set_id)", *initial_state), "fits"
    )
    orbits = fits.rows.drop("least_works", "best_km")
    regular_chunks = chunks.where("NOT is_crowded")
    skewed_chunks = chunks.where("is_crowded")
    n_skewed = skewed_chunks.select("object_id").distinct().count()
    linearize_regular = cache(
        lambda deep_space, use_broadcast: _linearize_residuals(
            _join_fits_by_object(regular_chunks, orbits, use_broadcast), deep_space
        )
    )
    linearize_skewed = cache(
        lambda deep_space: _linearize_residuals(
            _join_fits_by_chunk(skewed_chunks, orbits), deep_space
        )
    )

    convergence_checks = (
        "coalesce(score.used_km < best_km AND score.n_works >= least_works, false) AS is_better",
        f"""is_better AND score.used_km < {1 - _TOLERANCE_SHARE} * best_km
            AND step_km > greatest({_TOLERANCE_KM}, {_TOLERANCE_SHARE} * score.used_km) AS goes_on""",
    )
    corrected_elements = _apply_correction(
        [F.col("correction")[k] for k in _PARAMETER_INDICES]
    )
    next_state = (
        "step_no + 1 AS step_no",
        "score.n_works AS least_works",
        "score.used_km AS best_km",
    )
    step_results = []
    for step_no in range(max_steps + 1):
        is_current = F.col("step_no") == step_no
        current = fits.rows.where(is_current)
        n_fits, n_deep = current.agg(
            F.count("*"), F.count_if(F.col("model") == "deep_space")
        ).first()
        if step_results and not n_fits:
            break
        with temporary_tables(
            initial_orbits.sparkSession, adaptive=False
        ) as materialize_temp:
            linearized = linearize_regular(
                n_deep > 0, can_broadcast(initial_orbits.sparkSession, n_fits)
            ).where(is_current)
            steps = materialize_temp(
                _steps(
                    linearized.select(
                        "*", _fit_score(f"OVER (PARTITION BY {', '.join(_FIT_KEY)})")
                    )
                ),
                "steps",
            )
            if n_skewed:
                linearized = materialize_temp(
                    linearize_skewed(n_deep > 0).where(is_current), "linearized-fixes"
                )
                scores = linearized.groupBy(*_FIT_KEY).agg(_fit_score())
                scored = lookup_join(
                    linearized,
                    scores,
                    _FIT_KEY,
                    salt=["fix_id"],
                    lookup_rows=2 * n_skewed,
                )
                steps = steps.unionByName(_steps(scored))
            evaluated = current.join(steps, _FIT_KEY, "left")
            step_results.append(
                materialize(
                    evaluated.selectExpr("*", *convergence_checks), "judged-fits"
                )
            )
        active_fits = step_results[-1].where("goes_on")
        fits.append(
            with_model(
                active_fits.withColumns(corrected_elements).selectExpr(
                    *_FIT_KEY, *ELEMENT_COLS, *next_state
                )
            )
        )
    return reduce(DataFrame.unionByName, step_results)


def fit_orbits(versions: DataFrame, fixes: DataFrame, max_steps: int = 20) -> DataFrame:
    """Return one row per object, with its elements corrected if holdout validation shows an improvement.

    Epochs are unchanged, and all usable fixes are included regardless of the epoch's age. ``miss_before_km`` and
    ``miss_after_km`` are the median miss distances of the input and returned elements. ``held_out_before_km`` and
    ``held_out_after_km`` are the medians on the holdout set for the input elements and the trial fit.

    ``status`` is ``corrected`` if both the trial fit and the full fit improve on the holdout set, and the full fit also
    improves overall. Otherwise the elements are unchanged and it is ``no_gain``, ``too_few_fixes``, or
    ``model_failure`` (the input orbit propagates successfully to too few fixes). A fit that is still improving after
    ``max_steps`` stops there with ``converged`` set to false.
    """
    initial_orbits = materialize(
        with_model(versions.select("object_id", "set_id", *ELEMENT_COLS)),
        "issued-orbits",
    )
    measured = materialize(to_inertial_frame(usable_fixes(fixes)), "fitted-fixes")
    evaluations = _run_fit_iterations(
        initial_orbits,
        _chunk_fixes(measured, initial_orbits, initial_orbits.count()),
        max_steps,
    )

    def at_best_step(fit_filter: str, expr: str) -> str:
        return f"max_by({expr}, if({fit_filter} AND is_better, step_no, NULL))"

    fit_summary = evaluations.groupBy("object_id").agg(
        F.expr("min_by(score, step_no) AS before"),
        F.expr(f"{at_best_step('is_trial', 'score.held_out_km')} AS held_out_after_km"),
        F.expr(f"{at_best_step('NOT is_trial', 'score')} AS after"),
        F.expr(
            f"{at_best_step('NOT is_trial', 'struct(' + ', '.join(ELEMENT_COLS) + ')')} AS fitted"
        ),
        F.expr("if(count(score) > 0, count_if(NOT goes_on) = 2, NULL) AS converged"),
    )
    status = F.expr(f"""CASE WHEN n_fixes < {MIN_FIXES} THEN 'too_few_fixes'
            WHEN before.held_out_km IS NULL OR before.n_works < {MIN_FIXES} THEN 'model_failure'
            WHEN held_out_after_km < before.held_out_km AND after.held_out_km < before.held_out_km
                AND after.all_km < before.all_km THEN 'corrected' ELSE 'no_gain' END""")
    fix_counts = measured.groupBy("object_id").agg(F.count("*").alias("n_fixes"))
    results = (
        initial_orbits.join(fix_counts, "object_id", "left")
        .join(fit_summary, "object_id", "left")
        .fillna({"n_fixes": 0})
    )
    return results.withColumn("status", status).selectExpr(
        "object_id",
        "set_id",
        "status",
        "n_fixes",
        "before.all_km AS miss_before_km",
        "if(status = 'corrected', after, before).all_km AS miss_after_km",
        "before.held_out_km AS held_out_before_km",
        "held_out_after_km",
        "converged",
        *(
            f"if(status = 'corrected', fitted.{name}, {name}) AS {name}"
            for name in ELEMENT_COLS
        ),
    )


def orbit_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit every object's current elements to its measured fixes, so that searches can use more up-to-date orbits."""
    versions = get_current_versions(read_table(spark, data_dir, "element_sets"))
    return fit_orbits(versions, read_table(spark, data_dir, "position_fixes"))
