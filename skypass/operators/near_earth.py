"""The SGP4 orbit model as Spark SQL expressions.

The equations are those of Hoots and Roehrich, *Spacetrack Report No. 3* (1980), as revised by Vallado, Crawford,
Hujsak and Kelso, AIAA 2006-6753. Lengths are in Earth radii, times in minutes and angles in radians. Per-orbit terms
are separated from time-dependent terms so that they are computed before each orbit is expanded to one row per tick.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from skypass.columns import STATE_COLS
from skypass.functions.earth import J2, J3, J4, WGS72_MU, WGS72_RADIUS_KM
from skypass.operators.equations import (
    NAN,
    Equations,
    evaluate_blocks,
    get_referenced_names,
    filter_on_working_columns,
    solve,
)

# Values of the ``error`` column. All but the last are standard SGP4 error codes.
OK = 0
BAD_ECCENTRICITY = 1
NO_MEAN_MOTION = 2
BAD_PERTURBED_ECCENTRICITY = 3
BAD_SEMI_LATUS_RECTUM = 4
DECAYED = 6
NEEDS_DEEP_SPACE_MODEL = 100

DEEP_SPACE_PERIOD_MIN = 225

RE = WGS72_RADIUS_KM
KE = 60 / math.sqrt(RE**3 / WGS72_MU)

_TSINCE_MIN = "(unix_micros(ts) - unix_micros(epoch)) / 6e7"
MINUTES_SINCE_EPOCH = f"coalesce({_TSINCE_MIN}, {NAN})"

# Recover mean motion n and semi-major axis a by removing the first-order J2 term from the published mean motion.
_MEAN_ORBIT = {
    "e0": "eccentricity",
    "i0": "radians(inclination_deg)",
    "node0": "radians(raan_deg)",
    "argp0": "radians(arg_perigee_deg)",
    "m0": "radians(mean_anomaly_deg)",
    "n0": f"if(mean_motion_rev_day > 0, mean_motion_rev_day * {2 * math.pi} / 1440, {NAN})",
    "cos_i0": "cos(i0)",
    "sin_i0": "sin(i0)",
    "cos2": "cos_i0 * cos_i0",
    "tilt": "3 * cos2 - 1",
    "b2": "1 - e0 * e0",
    "oblate": f"{0.75 * J2} * tilt / (b2 * sqrt(b2))",
    "a1": f"pow({KE} / n0, 2 / 3)",
    "d1": "oblate / (a1 * a1)",
    "a2": "a1 * (1 - d1 / 3 - d1 * d1 - 134 * d1 * d1 * d1 / 81)",
    "n": "n0 / (1 + try_divide(oblate, a2 * a2))",
    "a": f"pow({KE} / n, 2 / 3)",
    "orbit_error": f"""CASE WHEN isnan(n) THEN {NO_MEAN_MOTION}
        WHEN {2 * math.pi} / n >= {DEEP_SPACE_PERIOD_MIN} THEN {NEEDS_DEEP_SPACE_MODEL} ELSE {OK} END""",
}

_SECULAR_RATES = {
    "inv_p2": "1 / (a * a * b2 * b2)",
    "g1": f"{1.5 * J2} * n * inv_p2",
    "g2": f"{0.75 * J2 * J2} * n * inv_p2 * inv_p2",
    "g3": f"{-0.46875 * J4} * n * inv_p2 * inv_p2",
    "m_dot": "n + sqrt(b2) * (0.5 * g1 * tilt + 0.0625 * g2 * (13 - 78 * cos2 + 137 * cos2 * cos2))",
    "argp_dot": """-0.5 * g1 * (1 - 5 * cos2) + 0.0625 * g2 * (7 - 114 * cos2 + 395 * cos2 * cos2)
        + g3 * (3 - 36 * cos2 + 49 * cos2 * cos2)""",
    "node_dot": "cos_i0 * (0.5 * g2 * (4 - 19 * cos2) + 2 * g3 * (3 - 7 * cos2) - g1)",
}

GRAVITY = _MEAN_ORBIT | _SECULAR_RATES

# Power-law atmospheric density model. Its altitude parameter is lowered for perigees under 156 km.
DRAG = {
    "perigee": f"(a * (1 - e0) - 1) * {RE}",
    "floor_km": "least(greatest(perigee - 78, 20), 78)",
    "floor_radius": f"1 + floor_km / {RE}",
    "xi": "try_divide(1, a - floor_radius)",
    "eta": "a * e0 * xi",
    "eta2": "eta * eta",
    "e_eta": "e0 * eta",
    "inv_psi": "try_divide(1, abs(1 - eta * eta))",
    "k0": f"pow(xi * (120 - floor_km) / {RE}, 4)",
    "k1": "k0 * inv_psi * inv_psi * inv_psi * sqrt(inv_psi)",
    "k2": """-3 * tilt * (1 - 2 * e_eta + eta2 * (1.5 - 0.5 * e_eta))
        + 0.75 * sin_i0 * sin_i0 * (2 * eta2 - e_eta * (1 + eta2)) * cos(2 * argp0)""",
    "c1": f"""bstar * k1 * n * (a * (1 + 1.5 * eta2 + e_eta * (4 + eta2))
        + {0.375 * J2} * xi * inv_psi * tilt * (8 + 3 * eta2 * (8 + eta2)))""",
    "e_drag": f"""2 * bstar * n * k1 * a * b2
        * (eta * (2 + 0.5 * eta2) + e0 * (0.5 + 2 * eta2) - {J2} * xi * k2 * inv_psi / a)""",
    "node_drag": "-3.5 * b2 * g1 * cos_i0 * c1",
    "l2": "1.5 * n * c1",
}


def long_period_terms(sin_i: str, cos_i: str) -> Equations:
    """Return the long-period J3 perturbation coefficients, given the sine and cosine of the inclination."""
    return {
        "sin_i": sin_i,
        "cos_i": cos_i,
        "pear_l": f"{-0.25 * J3 / J2} * sin_i * (3 + 5 * cos_i) / greatest(1 + cos_i, 1.5e-12)",
        "pear_y": f"{-0.5 * J3 / J2} * sin_i",
    }


# Higher-order drag terms, which SGP4 disables for perigees under 220 km.
_HIGHER_DRAG = {
    "high": "if(perigee >= 220, 1d, 0d)",
    "argp_drag": f"if(e0 > 1e-4, high * bstar * cos(argp0) * {-2 * J3 / J2} * k0 * xi * n * sin_i0 / e0, 0)",
    "m_drag": "if(e0 > 1e-4, high * (-2 / 3) * k0 * bstar / e_eta, 0)",
    "e_swing": "high * 2 * bstar * k1 * a * b2 * (1 + 2.75 * (eta2 + e_eta) + e_eta * eta2)",
    "density0": "1 + eta * cos(m0)",
    "sin_m0": "sin(m0)",
    "d2": "high * 4 * a * xi * c1 * c1",
    "d3": "(17 * a + floor_radius) * d2 * xi * c1 / 3",
    "d4": "(221 * a + 31 * floor_radius) * d2 * a * xi * xi * c1 * c1 / 6",
    "l3": "high * n * (d2 + 2 * c1 * c1)",
    "l4": "high * n * 0.25 * (3 * d3 + c1 * (12 * d2 + 10 * c1 * c1))",
    "l5": "high * n * 0.2 * (3 * d4 + 12 * c1 * d3 + 6 * d2 * d2 + 15 * c1 * c1 * (2 * d2 + c1 * c1))",
    "incl": "i0",
    **long_period_terms("sin_i0", "cos_i0"),
}

ECCENTRICITY_OUT_OF_RANGE = "e_raw >= 1 OR e_raw < -0.001"

# Mean elements at the sample's timestamp.
_MEAN_ELEMENTS = {
    "t": MINUTES_SINCE_EPOCH,
    "m_secular": "m0 + m_dot * t",
    "density": "1 + eta * cos(m_secular)",
    "shift": "argp_drag * t + m_drag * (density * density * density - density0 * density0 * density0)",
    "anomaly": "m_secular + shift + t * t * (l2 + t * (l3 + t * (l4 + t * l5)))",
    "argp": "argp0 + argp_dot * t - shift",
    "node": "node0 + (node_dot + node_drag * t) * t",
    "shrink": "1 - t * (c1 + t * (d2 + t * (d3 + t * d4)))",
    "axis": "a * shrink * shrink",
    "e_raw": "e0 - e_drag * t - e_swing * (sin(m_secular + shift) - sin_m0)",
    "ecc": "if(e_raw < 1e-6, 1e-6, e_raw)",
    "mean_error": f"""CASE WHEN orbit_error != {OK} THEN orbit_error
        WHEN {ECCENTRICITY_OUT_OF_RANGE} THEN {BAD_ECCENTRICITY} ELSE {OK} END""",
}


def _halley_step(k: int) -> Equations:
    """Return the equations for iteration ``k`` of Halley's third-order method on the eccentric longitude.

    For a negligible correction, the sine and cosine are updated linearly instead of being recomputed.
    """
    angle = f"angle{k}"
    sin = f"sin_e{k}"
    cos = f"cos_e{k}"
    step = f"step{k}"
    e_sin = f"(ax * {sin} - ay * {cos})"
    slope = f"(1 - ax * {cos} - ay * {sin})"
    residual = f"(mean_arg - {angle} + {e_sin})"
    return {
        step: f"try_divide({residual} * {slope}, {slope} * {slope} + 0.5 * {residual} * {e_sin})",
        f"angle{k + 1}": f"{angle} + {step}",
        f"sin_e{k + 1}": f"if(abs({step}) < 1e-8, {sin} + {step} * {cos}, sin({angle} + {step}))",
        f"cos_e{k + 1}": f"if(abs({step}) < 1e-8, {cos} - {step} * {sin}, cos({angle} + {step}))",
    }


# Solve Kepler's equation. The initial guess (Odell and Gooding, 1986) has an error of about e^4 / 20, so three
# iterations reach full precision up to an eccentricity of 0.97, and 3e-9 rad at 0.99.
KEPLER = {
    "inv_p": "try_divide(1, axis * (1 - ecc * ecc))",
    "ax": "ecc * cos(argp)",
    "ay": "ecc * sin(argp) + pear_y * inv_p",
    "turns": f"(anomaly + argp + pear_l * ax * inv_p) * {1 / (2 * math.pi)}",
    "mean_arg": f"(turns - rint(turns)) * {2 * math.pi}",
    "e2": "ax * ax + ay * ay",
    "sin_l": "sin(mean_arg)",
    "cos_l": "cos(mean_arg)",
    "angle0": "mean_arg + try_divide(ax * sin_l - ay * cos_l, sqrt(1 + e2 - 2 * (ax * cos_l + ay * sin_l)))",
    "sin_e0": "sin(angle0)",
    "cos_e0": "cos(angle0)",
    **_halley_step(0),
    **_halley_step(1),
    **_halley_step(2),
}

# Apply the short-period J2 terms, then rotate from the orbital plane into the TEME frame, in km and km/s.
OSCULATING = {
    "e_sin": "ax * sin_e3 - ay * cos_e3",
    "r_by_a": "1 - ax * cos_e3 - ay * sin_e3",
    "a_by_r": "try_divide(1, r_by_a)",
    "beta": "sqrt(1 - e2)",
    "inv_latus": "try_divide(1, axis * (1 - e2))",
    "circular": "try_divide(1, sqrt(axis))",
    "lean": "e_sin / (1 + beta)",
    "sin_u": "a_by_r * (sin_e3 - ay - ax * lean)",
    "cos_u": "a_by_r * (cos_e3 - ax + ay * lean)",
    "sin_2u": "2 * sin_u * cos_u",
    "cos_2u": "1 - 2 * sin_u * sin_u",
    "sin2_i": "sin_i * sin_i",
    "h1": f"{0.5 * J2} * inv_latus",
    "h2": "h1 * inv_latus",
    "h3": "h1 * circular * circular * circular",
    "radius": "axis * r_by_a * (1 - 1.5 * h2 * beta * (2 - 3 * sin2_i)) + 0.5 * h1 * sin2_i * cos_2u",
    "v_up": f"{RE * KE / 60} * (circular * a_by_r * e_sin - h3 * sin2_i * sin_2u)",
    "v_along": f"{RE * KE / 60} * (circular * a_by_r * beta + h3 * (sin2_i * cos_2u + 1.5 * (2 - 3 * sin2_i)))",
    "du": "-0.25 * h2 * (6 - 7 * sin2_i) * sin_2u",
    "node_k": "node + 1.5 * h2 * cos_i * sin_2u",
    "incl_k": "incl + 1.5 * h2 * cos_i * sin_i * cos_2u",
    "sin_uk": "sin_u * cos(du) + cos_u * sin(du)",
    "cos_uk": "cos_u * cos(du) - sin_u * sin(du)",
    "sin_node": "sin(node_k)",
    "cos_node": "cos(node_k)",
    "sin_ik": "sin(incl_k)",
    "cos_ik": "cos(incl_k)",
    "up_x": "cos_node * cos_uk - sin_node * cos_ik * sin_uk",
    "up_y": "sin_node * cos_uk + cos_node * cos_ik * sin_uk",
    "x_km": f"{RE} * radius * up_x",
    "y_km": f"{RE} * radius * up_y",
    "z_km": f"{RE} * radius * sin_ik * sin_uk",
    "vx_kms": "v_up * up_x - v_along * (cos_node * sin_uk + sin_node * cos_ik * cos_uk)",
    "vy_kms": "v_up * up_y - v_along * (sin_node * sin_uk - cos_node * cos_ik * cos_uk)",
    "vz_kms": "sin_ik * (v_up * sin_uk + v_along * cos_uk)",
    "error": f"""CASE WHEN mean_error != {OK} THEN mean_error WHEN e2 > 1 THEN {BAD_SEMI_LATUS_RECTUM}
        WHEN radius >= 1 AND NOT isnan(radius) THEN {OK} ELSE {DECAYED} END""",
}

SAMPLE_BLOCKS = (_MEAN_ELEMENTS | KEPLER, OSCULATING)


def state_columns(
    state: Sequence[str] = STATE_COLS, keep_failed: bool = False
) -> Equations:
    """Return the expressions for a model's output columns.

    The state is null for failed samples unless ``keep_failed`` is set. All outputs are null if ``ts`` or ``epoch`` is.
    """
    state_exprs = {
        name: name if keep_failed else f"if(error = {OK}, {name}, NULL)"
        for name in state
    }
    return {
        "tsince_min": _TSINCE_MIN,
        "error": "if(ts IS NULL OR epoch IS NULL, NULL, int(error))",
        **state_exprs,
    }


def with_model(orbits: DataFrame) -> DataFrame:
    """Add ``model``: ``deep_space`` for periods of 225 minutes or more, else ``near_earth``."""
    model_expr = (
        f"if(orbit_error = {NEEDS_DEEP_SPACE_MODEL}, 'deep_space', 'near_earth')"
    )
    return solve(orbits, _MEAN_ORBIT, results={"model": model_expr})


def with_coefficients(orbits: DataFrame, covered_only: bool = False) -> DataFrame:
    """Add the working columns that :func:`with_state` requires. ``covered_only`` drops orbits that always fail."""
    prepared = evaluate_blocks(
        orbits, GRAVITY, DRAG | _HIGHER_DRAG, keep=get_referenced_names(*SAMPLE_BLOCKS)
    )
    return (
        filter_on_working_columns(prepared, f"orbit_error = {OK}")
        if covered_only
        else prepared
    )


def with_state(
    samples: DataFrame, state: Sequence[str] = STATE_COLS, keep_failed: bool = False
) -> DataFrame:
    """Replace the coefficients with ``tsince_min``, ``error`` and the requested TEME ``state`` columns at ``ts``.

    ``keep_failed`` retains the computed state of failed samples, for searches that need a continuous trajectory.
    """
    return solve(samples, *SAMPLE_BLOCKS, results=state_columns(state, keep_failed))


def with_max_revolutions(orbits: DataFrame, start_us: int, end_us: int) -> DataFrame:
    """Add ``max_revolutions``, an upper bound on the revolutions between two timestamps, assuming worst-case drag.

    Far from the epoch, drag terms can make an orbit revolve much faster than its mean motion implies.
    """
    worst_case = {
        "age": f"greatest(abs({start_us} - unix_micros(epoch)), abs({end_us} - unix_micros(epoch))) / 6e7",
        "pace": "abs(m_dot) + age * (2 * abs(l2) + age * (3 * abs(l3) + age * (4 * abs(l4) + age * 5 * abs(l5))))",
    }
    revolutions = (
        f"if(orbit_error = {OK}, pace * {(end_us - start_us) / 6e7 / (2 * math.pi)}, 0)"
    )
    return solve(
        orbits,
        GRAVITY,
        DRAG | _HIGHER_DRAG,
        worst_case,
        results={"max_revolutions": revolutions},
    )
