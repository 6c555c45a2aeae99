"""Bounds on the orbit models' output within ``reach_us`` of a sample, so searches can skip intermediate timestamps.

For each model, worst-case rates bound the drift of the mean elements. Interval arithmetic then propagates those bounds
through Kepler's equation and the short-period terms. The bounds hold for any orbit, including one that behaves
erratically long after decay, and converge to the sample's own values as the window shrinks. They include the
deep-space model's discontinuities of a few hundredths of a degree where its published formulas switch branches.

``floor_km`` and ``ceiling_km`` bound the radius of every successful state in the window, and ``turn_rad`` bounds its
angle from the sample's direction. ``may_work`` and ``surely_works`` flag whether propagation can succeed, or is
guaranteed to succeed, in the window.
"""

import math

from pyspark.sql import DataFrame

from skypass.columns import POSITION_COLS
from skypass.functions.earth import J2
from skypass.operators import deep_space, near_earth
from skypass.operators.equations import Equations, solve

_TIME_WINDOW = {"w": "reach_us / 6e7", "age": "abs(t) + w"}

# ``d_x`` is the maximum change in x, and ``along`` is the mean anomaly plus the argument of perigee.
_NEAR_EARTH_DRIFT = {
    **_TIME_WINDOW,
    "d_shrink": "w * (abs(c1) + age * (2 * abs(d2) + age * (3 * abs(d3) + age * 4 * abs(d4))))",
    "axis_lo": "a * pow(greatest(abs(shrink) - d_shrink, 1e-9), 2)",
    "axis_hi": "a * pow(abs(shrink) + d_shrink + 1e-9, 2)",
    "d_shift": "w * (abs(argp_drag) + 3 * abs(m_drag * eta * m_dot) * pow(1 + abs(eta), 2))",
    "d_e": "w * abs(e_drag) + abs(e_swing) * least(w * abs(m_dot) + d_shift, 2)",
    "d_argp": "w * abs(argp_dot) + d_shift",
    "d_along": """w * (abs(m_dot + argp_dot)
        + age * (2 * abs(l2) + age * (3 * abs(l3) + age * (4 * abs(l4) + age * 5 * abs(l5)))))""",
    "d_plane": "w * (abs(node_dot) + 2 * age * abs(node_drag))",
}

# The Lyddane modification applies below an inclination of 0.2 rad. It is discontinuous at that threshold and where the
# node wraps around. Near the equator it can also rotate the node rapidly, which moves the orbital plane by at most
# twice its inclination per radian.
_DEEP_SPACE_STEPS = {
    "d_wave_i": f"w * {deep_space.max_periodic_rate('i')}",
    "d_wave_h": f"w * {deep_space.max_periodic_rate('h')}",
    "d_incl": "w * abs(i_rate) + d_wave_i",
    "d_node": "w * (abs(node_rate) + 2 * age * abs(node_drag))",
    "most_wave_i": "abs(wave_i) + d_wave_i",
    "most_incl": "abs(signed_i) + d_incl",
    "at_takeover": "if(abs(signed_i - 0.2) <= d_incl, 1.3 * most_wave_i + 2 * (abs(wave_h) + d_wave_h), 0)",
    "node_jump": f"if(abs(abs(mean_node) - {math.pi}) + d_node >= {math.pi}, {4 * math.pi}, d_node)",
    "lever": "sqrt(wave_h * wave_h + pow(sin_signed + wave_i * cos_signed, 2))",
    "push": "2 * (d_incl + d_wave_i + d_wave_h)",
    "swing": f"if(push < lever, push / lever, {2 * math.pi})",
    "d_steps": "at_takeover + if(signed_i - d_incl < 0.2, most_incl * (most_wave_i * node_jump + 2 * swing), 0)",
}

_DEEP_SPACE_DRIFT = {
    **_TIME_WINDOW,
    **_DEEP_SPACE_STEPS,
    "d_n": "if(laps = 0, 0, w * (abs(leg_pull) + (abs(dt) + w) * abs(leg_slope * (leg_n + lambda_drift))))",
    "shrink": "abs(1 - c1 * t)",
    "axis_lo": f"pow(cbrt({near_earth.KE} / (abs(n_now) + d_n + 1e-30)) * greatest(shrink - w * abs(c1), 1e-9), 2)",
    "axis_hi": f"pow(cbrt({near_earth.KE} / greatest(n_now - d_n, 1e-30)) * (shrink + w * abs(c1) + 1e-9), 2)",
    "d_e": f"w * (abs(e_rate - e_drag) + {deep_space.max_periodic_rate('e')})",
    "d_tilt": "2 * d_wave_i + 6 * d_wave_h + d_steps",
    "d_argp": f"w * (abs(argp_rate) + {deep_space.max_periodic_rate('g')}) + d_tilt",
    "d_along": f"""d_argp + w * (abs(n_now + m_rate - n) + d_n + 2 * age * (abs(l2) + 2 * abs(node_drag))
        + if(laps = 0, 0, dt * dt * abs(leg_slope * (leg_n + lambda_drift))) + {deep_space.max_periodic_rate('l')})""",
    "d_plane": "d_node + w * abs(i_rate) + d_tilt",
}

# ``e_room`` is the margin between the eccentricity and the limits of each model's valid range.
_NEAR_EARTH_ECCENTRICITY_MARGIN = {"e_room": "least(1 - e_raw, e_raw + 0.001)"}
_DEEP_SPACE_ECCENTRICITY_MARGIN = {
    "e_room": "if(n_now + d_n > 0, least(1 - e_raw, e_raw + 0.001, ecc, 1 - ecc), -1e30)"
}

# Bounds on the eccentricity vector (ax, ay) and the position in the orbit.
# ``rho`` is the radius divided by the semi-major axis, and ``b2`` is 1 - e^2.
_KEPLER_BOUNDS = {
    "ecc_lo": "least(greatest(ecc - d_e, 0), 1)",
    "ecc_hi": "least(abs(ecc) + d_e, 1)",
    "inv_p_lo": "1 / (axis_hi * (1 - ecc_lo * ecc_lo) + 1e-30)",
    "inv_p_hi": "1 / (axis_lo * (1 - ecc_hi * ecc_hi) + 1e-30)",
    "d_vector": "d_e + abs(ecc) * least(d_argp, 2) + abs(pear_y) * (inv_p_hi - inv_p_lo)",
    "e_lo": "greatest(nanvl(sqrt(e2), 0) - d_vector, abs(pear_y) * inv_p_lo - ecc_hi, 0)",
    "e_hi": "least(sqrt(e2) + d_vector, ecc_hi + abs(pear_y) * inv_p_hi, 1)",
    "b2_lo": "1 - e_hi * e_hi + 1e-30",
    "b2_hi": "greatest(1 - e_lo * e_lo, 0) + 1e-30",
    "d_mean_arg": "d_along + abs(pear_l) * (d_vector * inv_p_hi + ecc_hi * (inv_p_hi - inv_p_lo))",
    "rho2": "if(e2 < 1, r_by_a * r_by_a, 1)",
    "d_rho2": "if(e2 < 1, (2 + 4 * e_hi) * d_vector + 2 * e_hi * d_mean_arg, 3)",
    "rho_lo": "greatest(sqrt(greatest(rho2 - d_rho2, 0)), 1 - e_hi)",
    "rho_hi": "least(sqrt(rho2 + d_rho2), 1 + e_hi)",
    "d_u": "(d_mean_arg + 4 * d_vector) / (rho_lo * rho_lo + 1e-30) + 3 * d_vector / b2_lo",
}

# The radius is rho * scale + h1 * ripple.
_OSCULATING_BOUNDS = {
    "h1_lo": f"{0.5 * J2} / (axis_hi * b2_hi)",
    "h1_hi": f"{0.5 * J2} / (axis_lo * b2_lo)",
    "least_squash": "(4.5 * sin2_i - 3) * h1_lo / sqrt(b2_hi)",
    "most_squash": "(4.5 * sin2_i - 3) * h1_hi / sqrt(b2_lo)",
    "scale_lo": "axis_lo + least(least_squash, most_squash)",
    "scale_hi": "axis_hi + greatest(least_squash, most_squash)",
    "ripple_lo": "0.5 * sin2_i * if(e2 < 1, greatest(cos_2u - 2 * d_u, -1), -1)",
    "ripple_hi": "0.5 * sin2_i * if(e2 < 1, least(cos_2u + 2 * d_u, 1), 1)",
    "radius_lo": "least(rho_lo * scale_lo, rho_hi * scale_lo) + least(h1_lo * ripple_lo, h1_hi * ripple_lo) - 1e-9",
    "radius_hi": """greatest(rho_lo * scale_hi, rho_hi * scale_hi) + greatest(h1_lo * ripple_hi, h1_hi * ripple_hi)
        + 1e-9""",
    "turn": f"d_u + d_plane + {7.5 / J2} * (h1_hi * h1_hi * (1 + 2 * d_u) - h1_lo * h1_lo)",
    "verdict": """CASE WHEN isnan(radius_lo + radius_hi + e_room + d_e + d_along) THEN 0
        WHEN e_room + d_e < 0 OR e_lo > 1 OR radius_hi < 1 THEN 0
        WHEN e_room > d_e AND e_hi < 1 AND radius_lo > 1 THEN 2 ELSE 1 END""",
}

_OUTPUT_COLUMNS = {
    **near_earth.state_columns(POSITION_COLS, keep_failed=True),
    "floor_km": f"{near_earth.RE} * greatest(radius_lo, 1)",
    "ceiling_km": f"{near_earth.RE} * radius_hi",
    "turn_rad": "turn",
    "may_work": "verdict > 0",
    "surely_works": "verdict = 2",
}

# Approximate the mean orbit as uniform circular motion. ``wobble`` bounds the angular effect of the short-period terms,
# and ``centre`` bounds the equation of the centre: mean to eccentric anomaly, plus eccentric to true anomaly.
_CIRCLE_BOUNDS = {
    "wobble": f"{7.5 / J2} * h1_hi * h1_hi + 1e-6",
    "centre": "e_hi + 2 * asin(e_hi / (1 + sqrt(b2_lo)))",
    "pace": "m_dot + argp_dot",
    "off_plane": "d_plane + wobble",
    "off_course": "off_plane + centre + d_along - w * abs(pace) + abs(pear_l) * ecc_hi * inv_p_hi",
    "sin_mean_node": "sin(node)",
    "cos_mean_node": "cos(node)",
    "mean_u": "anomaly + argp",
}

POLE = ("pole_x", "pole_y", "pole_z")
NODE = ("node_x", "node_y")

_CIRCLE_OUTPUT_COLUMNS = {
    **{name: _OUTPUT_COLUMNS[name] for name in ("floor_km", "ceiling_km", "may_work")},
    **dict(
        zip(
            POLE,
            ("sin_mean_node * sin_i", "-cos_mean_node * sin_i", "cos_i"),
            strict=True,
        )
    ),
    **dict(zip(NODE, ("cos_mean_node", "sin_mean_node"), strict=True)),
    "phase_rad": "mean_u",
    "pace_rad_us": "pace / 6e7",
    "off_plane_rad": "off_plane",
    "off_course_rad": "off_course",
}


def _near_earth_blocks() -> tuple[Equations, ...]:
    mean_block, osculating_block = near_earth.SAMPLE_BLOCKS
    return (
        mean_block,
        _NEAR_EARTH_DRIFT,
        osculating_block,
        _NEAR_EARTH_ECCENTRICITY_MARGIN | _KEPLER_BOUNDS,
        _OSCULATING_BOUNDS,
    )


def near_earth_bounds(samples: DataFrame) -> DataFrame:
    """Like :func:`skypass.operators.near_earth.with_state`, but add the position (even on failure) and the bounds."""
    return solve(samples, *_near_earth_blocks(), results=_OUTPUT_COLUMNS)


def near_earth_circle_bounds(samples: DataFrame) -> DataFrame:
    """Compute bounds that stay tight over whole revolutions: the radius range, ``may_work`` and a great circle.

    The circle is defined by its ``POLE`` and ascending ``NODE``. A reference point moves along it at ``pace_rad_us``
    and is ``phase_rad`` past the node at the sample time. The direction of every successful state in the window is at
    most ``off_plane_rad`` from the circle, and at most ``off_course_rad`` from the reference point at the same time.
    """
    return solve(
        samples, *_near_earth_blocks(), _CIRCLE_BOUNDS, results=_CIRCLE_OUTPUT_COLUMNS
    )


def deep_space_bounds(samples: DataFrame) -> DataFrame:
    """Like :func:`near_earth_bounds`, for the deep-space model. The window must stay within the sample's leg."""
    *element_blocks, osculating_block = deep_space.SAMPLE_BLOCKS
    blocks = (
        *element_blocks,
        _DEEP_SPACE_DRIFT,
        osculating_block,
        _DEEP_SPACE_ECCENTRICITY_MARGIN | _KEPLER_BOUNDS,
        _OSCULATING_BOUNDS,
    )
    return solve(samples, *blocks, results=_OUTPUT_COLUMNS)
