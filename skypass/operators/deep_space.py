"""The SDP4 orbit model, for periods of 225 minutes or more, as Spark SQL expressions.

Extends :mod:`skypass.operators.near_earth` with solar and lunar perturbations and the geopotential resonance of
12-hour and 24-hour orbits. Sources, units and most symbols follow the same two reports.

Resonance is integrated outward from the epoch in 12-hour steps (legs). One scan per span computes the integrator state
at the start of each leg, the span is split at leg boundaries, and ticks are extrapolated within a leg. These states can
be persisted (:func:`resonance_states`), and integration resumes from an orbit's ``resonance`` column if it has one.
"""

import math
from collections.abc import Collection, Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skypass.columns import STATE_COLS
from skypass.functions.time import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    floor_div,
    sidereal_degrees_sql,
    to_micros,
)
from skypass.operators import near_earth
from skypass.operators.equations import (
    Equations,
    assign,
    add_working_columns,
    evaluate_blocks,
    get_referenced_names,
    solve,
    drop_working_columns,
)
from skypass.operators.timegrid import SPAN, with_span

# Integrator state column: signed ``n_legs`` from the epoch, and the resonant ``longitude`` and mean ``motion``.
RESONANCE = "resonance"

_TWO_PI = 2 * math.pi
_EARTH_ROTATION_RAD_MIN = 4.37526908801129966e-3
_LEG_MIN = 720
LEG_US = _LEG_MIN * MICROS_PER_MINUTE
_LUNAR_THEORY_EPOCH = datetime(1899, 12, 31, 12, tzinfo=UTC)


class _PerturbingBody(NamedTuple):
    """A perturbing body's symbol suffix, perturbation coefficient, orbital eccentricity and mean motion."""

    tag: str
    pull: float
    eccentricity: float
    mean_motion: float


_SUN = _PerturbingBody("s", 2.9864797e-6, 0.01675, 1.19459e-5)
_MOON = _PerturbingBody("m", 4.7968065e-7, 0.05490, 1.5835218e-4)

# Each body's orbit at the epoch: perigee g, inclination j, node h relative to the satellite's, and mean anomaly.
_BODY_ORBITS = {
    "days": f"(unix_micros(epoch) - ({to_micros(_LUNAR_THEORY_EPOCH)})) / {MICROS_PER_DAY}",
    "sidereal0": f"radians({sidereal_degrees_sql('epoch')})",
    "sin_w": "sin(argp0)",
    "cos_w": "cos(argp0)",
    "e0sq": "e0 * e0",
    "cos_g_s": "0.1945905d",
    "sin_g_s": "-0.98088458d",
    "cos_j_s": "0.91744867d",
    "sin_j_s": "0.39785416d",
    "cos_h_s": "cos(node0)",
    "sin_h_s": "sin(node0)",
    "anomaly0_s": "6.2565837 + 0.017201977 * days",
    "moon_node": "4.5236020 - 9.2422029e-4 * days",
    "moon_perigee": "5.8351514 + 0.0019443680 * days",
    "cos_j_m": "0.91375164 - 0.03568096 * cos(moon_node)",
    "sin_j_m": "sqrt(1 - cos_j_m * cos_j_m)",
    "moon_h": "asin(0.089683511 * sin(moon_node) / sin_j_m)",
    "moon_g": """moon_perigee - moon_node + atan2(sin_j_s * sin(moon_node) / sin_j_m,
        cos(moon_h) * cos(moon_node) + cos_j_s * sin(moon_h) * sin(moon_node))""",
    "cos_g_m": "cos(moon_g)",
    "sin_g_m": "sin(moon_g)",
    "cos_h_m": "cos(node0 - moon_h)",
    "sin_h_m": "sin(node0 - moon_h)",
    "anomaly0_m": "4.7199672 + 0.22997150 * days - moon_perigee",
}

# Per-body equation templates, where ``@`` is the placeholder for the body's suffix.
# The first block gives the direction cosines of the body's orbital axes relative to the satellite's orbit.
_DIRECTION_COSINES = {
    "a1@": "cos_g@ * cos_h@ + sin_g@ * cos_j@ * sin_h@",
    "a3@": "cos_g@ * cos_j@ * sin_h@ - sin_g@ * cos_h@",
    "a7@": "sin_g@ * cos_j@ * cos_h@ - cos_g@ * sin_h@",
    "a8@": "sin_g@ * sin_j@",
    "a9@": "sin_g@ * sin_h@ + cos_g@ * cos_j@ * cos_h@",
    "a10@": "cos_g@ * sin_j@",
    "a2@": "cos_i0 * a7@ + sin_i0 * a8@",
    "a4@": "cos_i0 * a9@ + sin_i0 * a10@",
    "a5@": "cos_i0 * a8@ - sin_i0 * a7@",
    "a6@": "cos_i0 * a10@ - sin_i0 * a9@",
    "x1@": "a1@ * cos_w + a2@ * sin_w",
    "x2@": "a3@ * cos_w + a4@ * sin_w",
    "x3@": "a2@ * cos_w - a1@ * sin_w",
    "x4@": "a4@ * cos_w - a3@ * sin_w",
    "x5@": "a5@ * sin_w",
    "x6@": "a6@ * sin_w",
    "x7@": "a5@ * cos_w",
    "x8@": "a6@ * cos_w",
}

_THIRD_BODY_TERMS = {
    "z31@": "12 * x1@ * x1@ - 3 * x3@ * x3@",
    "z32@": "24 * x1@ * x2@ - 6 * x3@ * x4@",
    "z33@": "12 * x2@ * x2@ - 3 * x4@ * x4@",
    "z1@": "6 * (a1@ * a1@ + a2@ * a2@) + (1 + e0sq) * z31@",
    "z2@": "12 * (a1@ * a3@ + a2@ * a4@) + (1 + e0sq) * z32@",
    "z3@": "6 * (a3@ * a3@ + a4@ * a4@) + (1 + e0sq) * z33@",
    "z11@": "-6 * a1@ * a5@ - e0sq * (24 * x1@ * x7@ + 6 * x3@ * x5@)",
    "z12@": "-6 * (a1@ * a6@ + a3@ * a5@) - e0sq * (24 * (x2@ * x7@ + x1@ * x8@) + 6 * (x3@ * x6@ + x4@ * x5@))",
    "z13@": "-6 * a3@ * a6@ - e0sq * (24 * x2@ * x8@ + 6 * x4@ * x6@)",
    "z21@": "6 * a2@ * a5@ + e0sq * (24 * x1@ * x5@ - 6 * x3@ * x7@)",
    "z22@": "6 * (a4@ * a5@ + a2@ * a6@) + e0sq * (24 * (x2@ * x5@ + x1@ * x6@) - 6 * (x4@ * x7@ + x3@ * x8@))",
    "z23@": "6 * a4@ * a6@ + e0sq * (24 * x2@ * x6@ - 6 * x4@ * x8@)",
    "s3@": "{body.pull} / n",
    "s2@": "-0.5 * s3@ / sqrt(b2)",
    "s4@": "s3@ * sqrt(b2)",
    "s1@": "-15 * e0 * s4@",
}

# Secular rates and periodic amplitudes that the body causes in e, i, mean anomaly l, perigee g and node h.
_PERTURBATION_COEFFICIENTS = {
    "e_rate@": "{body.mean_motion} * s1@ * (x1@ * x3@ + x2@ * x4@)",
    "i_rate@": "{body.mean_motion} * s2@ * (z11@ + z13@)",
    "l_rate@": "-{body.mean_motion} * s3@ * (z1@ + z3@ - 14 - 6 * e0sq)",
    "g_rate@": "{body.mean_motion} * s4@ * (z31@ + z33@ - 6)",
    "h_rate@": "-{body.mean_motion} * s2@ * (z21@ + z23@)",
    "e2@": "2 * s1@ * (x2@ * x3@ + x1@ * x4@)",
    "e3@": "2 * s1@ * (x2@ * x4@ - x1@ * x3@)",
    "i2@": "2 * s2@ * z12@",
    "i3@": "2 * s2@ * (z13@ - z11@)",
    "l2@": "-2 * s3@ * z2@",
    "l3@": "-2 * s3@ * (z3@ - z1@)",
    "l4@": "2 * s3@ * (21 + 9 * e0sq) * {body.eccentricity}",
    "g2@": "2 * s4@ * z32@",
    "g3@": "2 * s4@ * (z33@ - z31@)",
    "g4@": "-18 * s4@ * {body.eccentricity}",
    "h2@": "-2 * s2@ * z22@",
    "h3@": "-2 * s2@ * (z23@ - z21@)",
}


def _substitute_body(body: _PerturbingBody, block: Equations) -> Equations:
    """Substitute the body's suffix and constants into a template block."""
    suffix = f"_{body.tag}"
    return {
        name.replace("@", suffix): value.replace("@", suffix).format(body=body)
        for name, value in block.items()
    }


# Combined solar and lunar rates. Within 3 degrees of the equator the node is ill-defined, so ``h_rate`` is set to 0.
# ``daily`` and ``half_daily`` are 1 for an orbit in that resonance; ``lambda`` is its resonant longitude.
_SECULAR_RATES = {
    "e_rate": "e_rate_s + e_rate_m",
    "i_rate": "i_rate_s + i_rate_m",
    "h_rate": f"if(i0 < 5.2359877e-2 OR i0 > {math.pi - 5.2359877e-2}, 0, (h_rate_s + h_rate_m) / sin_i0)",
    "m_rate": "m_dot + l_rate_s + l_rate_m",
    "argp_rate": "argp_dot + g_rate_s + g_rate_m - cos_i0 * h_rate",
    "node_rate": "node_dot + h_rate",
    "daily": "if(n > 0.0034906585 AND n < 0.0052359877, 1, 0)",
    "half_daily": "if(n >= 8.26e-3 AND n <= 9.24e-3 AND e0 >= 0.5, 1, 0)",
    "laps": "daily + 2 * half_daily",
    "lambda0": "m0 + daily * argp0 + laps * (node0 - sidereal0)",
    "lambda_drift": f"m_rate + daily * argp_rate + laps * (node_rate - {_EARTH_ROTATION_RAD_MIN}) - n",
}


def _eccentricity_polynomial(*coefficients: float) -> str:
    """Build SQL for a polynomial in the eccentricity, with coefficients in ascending order of power."""
    first, *rest = coefficients
    return (
        f"({first} + e0 * {_eccentricity_polynomial(*rest)})" if rest else f"({first})"
    )


class _ResonanceTerm(NamedTuple):
    """A resonance term of the form amplitude * sin(argp_multiple * perigee + multiple * lambda - phase)."""

    degree: int
    strength: float
    argp_multiple: int
    multiple: int
    phase: float
    of_inclination: str
    of_eccentricity: str


# The published resonance terms of the geopotential.
_SYNCHRONOUS_TERMS = {
    "del1": _ResonanceTerm(
        3,
        2.1460748e-6,
        0,
        1,
        0.13130908,
        "0.9375 * (1 - cos2) * (1 + 3 * cos_i0) - 0.75 * (1 + cos_i0)",
        _eccentricity_polynomial(1, 0, 2),
    ),
    "del2": _ResonanceTerm(
        2,
        1.7891679e-6,
        0,
        2,
        2 * 2.8843198,
        "0.75 * pow(1 + cos_i0, 2)",
        _eccentricity_polynomial(1, 0, -2.5, 0, 0.8125),
    ),
    "del3": _ResonanceTerm(
        3,
        2.2123015e-7,
        0,
        3,
        3 * 0.37448087,
        "1.875 * pow(1 + cos_i0, 3)",
        _eccentricity_polynomial(1, 0, -6, 0, 6.60937),
    ),
}
_HALF_DAY_TERMS = {
    "d2201": _ResonanceTerm(
        2,
        1.7891679e-6,
        2,
        1,
        5.7686396,
        "0.75 * (1 + 2 * cos_i0 + cos2)",
        "-0.306 - (e0 - 0.64) * 0.440",
    ),
    "d2211": _ResonanceTerm(
        2,
        1.7891679e-6,
        0,
        1,
        5.7686396,
        "1.5 * (1 - cos2)",
        f"if(e0 <= 0.65, {_eccentricity_polynomial(3.616, -13.247, 16.29)}, {_eccentricity_polynomial(-72.099, 331.819, -508.738, 266.724)})",
    ),
    "d3210": _ResonanceTerm(
        3,
        3.7393792e-7,
        1,
        1,
        0.95240898,
        "1.875 * sin_i0 * (1 - 2 * cos_i0 - 3 * cos2)",
        f"""if(e0 <= 0.65, {_eccentricity_polynomial(-19.302, 117.39, -228.419, 156.591)},
            {_eccentricity_polynomial(-346.844, 1582.851, -2415.925, 1246.113)})""",
    ),
    "d3222": _ResonanceTerm(
        3,
        3.7393792e-7,
        -1,
        1,
        0.95240898,
        "-1.875 * sin_i0 * (1 + 2 * cos_i0 - 3 * cos2)",
        f"""if(e0 <= 0.65, {_eccentricity_polynomial(-18.9068, 109.7927, -214.6334, 146.5816)},
            {_eccentricity_polynomial(-342.585, 1554.908, -2366.899, 1215.972)})""",
    ),
    "d4410": _ResonanceTerm(
        4,
        7.3636953e-9,
        2,
        2,
        1.8014998,
        "26.25 * (1 - cos2) * (1 + 2 * cos_i0 + cos2)",
        f"""if(e0 <= 0.65, {_eccentricity_polynomial(-41.122, 242.694, -471.094, 313.953)},
            {_eccentricity_polynomial(-1052.797, 4758.686, -7193.992, 3651.957)})""",
    ),
    "d4422": _ResonanceTerm(
        4,
        7.3636953e-9,
        0,
        2,
        1.8014998,
        "39.375 * (1 - cos2) * (1 - cos2)",
        f"""if(e0 <= 0.65, {_eccentricity_polynomial(-146.407, 841.88, -1629.014, 1083.435)},
            {_eccentricity_polynomial(-3581.69, 16178.11, -24462.77, 12422.52)})""",
    ),
    "d5220": _ResonanceTerm(
        5,
        1.1428639e-7,
        1,
        1,
        1.0508330,
        "9.84375 * sin_i0 * ((1 - cos2) * (1 - 2 * cos_i0 - 5 * cos2) + 0.33333333 * (4 * cos_i0 + 6 * cos2 - 2))",
        f"""CASE WHEN e0 <= 0.65 THEN {_eccentricity_polynomial(-532.114, 3017.977, -5740.032, 3708.276)}
            WHEN e0 <= 0.715 THEN {_eccentricity_polynomial(1464.74, -4664.75, 3763.64)}
            ELSE {_eccentricity_polynomial(-5149.66, 29936.92, -54087.36, 31324.56)} END""",
    ),
    "d5232": _ResonanceTerm(
        5,
        1.1428639e-7,
        -1,
        1,
        1.0508330,
        "sin_i0 * (4.92187512 * (1 - cos2) * (10 * cos2 - 4 * cos_i0 - 2) + 6.56250012 * (1 + 2 * cos_i0 - 3 * cos2))",
        f"""if(e0 < 0.7, {_eccentricity_polynomial(-853.666, 4690.25, -8624.77, 5341.4)},
            {_eccentricity_polynomial(-40023.88, 170470.89, -242699.48, 115605.82)})""",
    ),
    "d5421": _ResonanceTerm(
        5,
        2.1765803e-9,
        1,
        2,
        4.4108898,
        "29.53125 * sin_i0 * (2 - 8 * cos_i0 + cos2 * (8 * cos_i0 + 10 * cos2 - 12))",
        f"""if(e0 < 0.7, {_eccentricity_polynomial(-822.71072, 4568.6173, -8491.4146, 5337.524)},
            {_eccentricity_polynomial(-51752.104, 218913.95, -309468.16, 146349.42)})""",
    ),
    "d5433": _ResonanceTerm(
        5,
        2.1765803e-9,
        -1,
        2,
        4.4108898,
        "29.53125 * sin_i0 * (cos2 * (12 + 8 * cos_i0 - 10 * cos2) - 8 * cos_i0 - 2)",
        f"""if(e0 < 0.7, {_eccentricity_polynomial(-919.2277, 4988.61, -9064.77, 5542.21)},
            {_eccentricity_polynomial(-37995.78, 161616.52, -229838.2, 109377.94)})""",
    ),
}

_AMPLITUDES = {
    name: f"{3 * term.multiple * term.strength} * n * n / pow(a, {term.degree})"
    f" * ({term.of_inclination}) * ({term.of_eccentricity})"
    for name, term in (_SYNCHRONOUS_TERMS | _HALF_DAY_TERMS).items()
}


def _resonance_derivatives(longitude: str, leg: str) -> tuple[str, str]:
    """Build SQL for the mean motion rate at the start of a leg, and its derivative with respect to longitude."""

    def build_angle(term: _ResonanceTerm) -> str:
        perigee = (
            f" + {term.argp_multiple} * (argp0 + argp_dot * {_LEG_MIN} * {leg})"
            if term.argp_multiple
            else ""
        )
        return f"{term.multiple} * {longitude} - {term.phase}{perigee}"

    rates, slopes = [], []
    for terms in (_SYNCHRONOUS_TERMS, _HALF_DAY_TERMS):
        rates.append(
            " + ".join(
                f"{name} * sin({build_angle(term)})" for name, term in terms.items()
            )
        )
        slopes.append(
            " + ".join(
                f"{term.multiple} * {name} * cos({build_angle(term)})"
                for name, term in terms.items()
            )
        )
    return f"if(daily = 1, {', '.join(rates)})", f"if(daily = 1, {', '.join(slopes)})"


def _integrate_to_leg(state: str, target_leg: str) -> str:
    """Build SQL for the integrator state at a leg, resuming from ``state`` if it is between the epoch and that leg."""
    start = f"if({state}.n_legs BETWEEN least({target_leg}, 0) AND greatest({target_leg}, 0), {state}, at_epoch)"
    n_dot, slope = _resonance_derivatives("acc.longitude", "acc.n_legs")
    step_min = f"sign({target_leg}) * {_LEG_MIN}"
    half_step_sq = _LEG_MIN**2 // 2
    lambda_dot = "(acc.motion + lambda_drift)"
    return f"""aggregate(array_repeat(0, int(abs({target_leg} - {start}.n_legs))), {start}, (acc, _) -> named_struct(
        'n_legs', acc.n_legs + bigint(sign({target_leg})),
        'longitude', acc.longitude + {lambda_dot} * {step_min} + {n_dot} * {half_step_sq},
        'motion', acc.motion + {n_dot} * {step_min} + {slope} * {lambda_dot} * {half_step_sq}))"""


def _tick_to_leg(tick: str) -> str:
    """Build SQL for the signed number of whole legs from the epoch to a tick. Non-resonant orbits always get 0."""
    return f"if(laps = 0, 0, (start_us + ({tick}) * step_us - unix_micros(epoch)) div {LEG_US})"


def _leg_to_first_tick(leg: str) -> str:
    """Build SQL for a leg's first tick. Legs are numbered outward from the epoch, so leg 0 covers both sides of it."""
    offset_us = f"if({leg} > 0, ({leg}) * {LEG_US}, ({leg} - 1) * {LEG_US} + 1)"
    return f"(unix_micros(epoch) + {offset_us} - start_us - 1) div step_us + 1"


# Find the legs that contain a tick, then scan them in integration order to get the integrator state at each.
_LEGS = {
    "at_epoch": "named_struct('n_legs', 0L, 'longitude', lambda0, 'motion', n)",
    "first_leg": _tick_to_leg("first_tick"),
    "last_leg": _tick_to_leg("end_tick - 1"),
    "legs": f"""if(step_us <= {LEG_US}, sequence(first_leg, last_leg),
        array_distinct(transform(sequence(first_tick, end_tick - 1), k -> {_tick_to_leg("k")})))""",
}
_LEG_SCAN_EXPR = f"""explode(slice(aggregate(
    concat(reverse(filter(legs, k -> k < 0)), filter(legs, k -> k >= 0)), array(given),
    (done, goal) -> array_append(done, {_integrate_to_leg("element_at(done, -1)", "goal")})), 2, size(legs)))"""
_LEG_START = {
    "leg": "reached.n_legs",
    "leg_lambda": "reached.longitude",
    "leg_n": "reached.motion",
}
_LEG_TICKS = {
    "first_tick": f"if(reached.n_legs = first_leg, first_tick, {_leg_to_first_tick('reached.n_legs')})",
    "end_tick": f"if(reached.n_legs = last_leg, end_tick, {_leg_to_first_tick('reached.n_legs + 1')})",
}
_LEG_RATES = dict(
    zip(
        ("leg_pull", "leg_slope"),
        _resonance_derivatives("leg_lambda", "leg"),
        strict=True,
    )
)

_MEAN_ELEMENTS = {
    "t": near_earth.MINUTES_SINCE_EPOCH,
    "dt": f"t - {_LEG_MIN} * leg",
    "mean_node": f"(node0 + (node_rate + node_drag * t) * t) % {_TWO_PI}",
    "mean_argp": "argp0 + argp_rate * t",
    "n_now": "if(laps = 0, n, leg_n + dt * (leg_pull + 0.5 * dt * leg_slope * (leg_n + lambda_drift)))",
    "lambda_now": "leg_lambda + dt * (leg_n + lambda_drift + 0.5 * dt * leg_pull)",
    "mean_m": f"""l2 * t * t + if(laps = 0, m0 + m_rate * t,
        lambda_now - daily * mean_argp - laps * (mean_node - sidereal0 - {_EARTH_ROTATION_RAD_MIN} * t))""",
    "root_axis": f"cbrt(try_divide({near_earth.KE}, n_now)) * (1 - c1 * t)",
    "axis": "root_axis * root_axis",
    "e_raw": "e0 + (e_rate - e_drag) * t",
}

# A body's orbital phase, and the three basis functions (f2, f3, f4) of its periodic terms.
_PHASE = {
    "anomaly@": "anomaly0@ + {body.mean_motion} * t",
    "place@": "anomaly@ + 2 * {body.eccentricity} * sin(anomaly@)",
    "f4@": "sin(place@)",
    "f2@": "0.5 * f4@ * f4@ - 0.25",
    "f3@": "-0.5 * f4@ * cos(place@)",
}

# Indexes of the basis functions that contribute to each element.
_PERIODIC_TERM_INDEXES = {"e": "23", "i": "23", "l": "234", "g": "234", "h": "23"}


def _periodic_correction(element: str) -> str:
    return " + ".join(
        f"{element}{k}_{body.tag} * f{k}_{body.tag}"
        for body in (_SUN, _MOON)
        for k in _PERIODIC_TERM_INDEXES[element]
    )


def max_periodic_rate(element: str) -> str:
    """Build SQL for an upper bound on the rate at which the periodic terms change an element.

    Each basis function's rate of change is bounded by its body's maximum angular rate.
    """
    max_rates = {
        body.tag: body.mean_motion * (1 + 2 * body.eccentricity)
        for body in (_SUN, _MOON)
    }
    return f"({' + '.join(f'abs({element}{k}_{tag}) * {max_rates[tag]}' for tag in max_rates for k in _PERIODIC_TERM_INDEXES[element])})"


_PERIODICS = {
    **_substitute_body(_SUN, _PHASE),
    **_substitute_body(_MOON, _PHASE),
    **{
        f"wave_{element}": _periodic_correction(element)
        for element in _PERIODIC_TERM_INDEXES
    },
}

# Below an inclination of 0.2 rad the node uses the Lyddane modification, which avoids dividing by sin(i).
# A negative inclination describes the same plane with the node and perigee rotated by 180 degrees.
_PERTURBED_ELEMENTS = {
    "signed_i": "i0 + i_rate * t + wave_i",
    "sin_signed": "sin(signed_i)",
    "cos_signed": "cos(signed_i)",
    "node_shift": """if(signed_i >= 0.2, try_divide(wave_h, sin_signed),
        atan2(wave_h, sin_signed + wave_i * cos_signed))""",
    "flip": f"if(signed_i < 0, {math.pi}d, 0)",
    "node": "mean_node + node_shift + flip",
    "argp": """mean_argp + wave_g - cos_signed * node_shift - flip
        - if(signed_i >= 0.2, 0, wave_i * mean_node * sin_signed)""",
    "anomaly": "mean_m + wave_l",
    "incl": "abs(signed_i)",
    "ecc": "if(e_raw < 1e-6, 1e-6, e_raw) + wave_e",
    **near_earth.long_period_terms("sign(signed_i) * sin_signed", "cos_signed"),
    "mean_error": f"""CASE WHEN n_now <= 0 THEN {near_earth.NO_MEAN_MOTION}
        WHEN {near_earth.ECCENTRICITY_OUT_OF_RANGE} THEN {near_earth.BAD_ECCENTRICITY}
        WHEN ecc < 0 OR ecc > 1 THEN {near_earth.BAD_PERTURBED_ECCENTRICITY} ELSE {near_earth.OK} END""",
}

_ORBIT_BLOCKS = (
    near_earth.GRAVITY,
    near_earth.DRAG | _BODY_ORBITS,
    *(
        _substitute_body(body, block)
        for body in (_SUN, _MOON)
        for block in (
            _DIRECTION_COSINES | _THIRD_BODY_TERMS,
            _PERTURBATION_COEFFICIENTS,
        )
    ),
    _SECULAR_RATES,
    _AMPLITUDES,
)
SAMPLE_BLOCKS = (
    _MEAN_ELEMENTS | _PERIODICS,
    _PERTURBED_ELEMENTS | near_earth.KEPLER,
    near_earth.OSCULATING,
)


def _split_spans_by_leg(spans: DataFrame, keep: Collection[str]) -> DataFrame:
    """Split spans into one row per leg that contains a tick, with the integrator state in ``reached``."""
    initial_state = (
        f"coalesce({RESONANCE}, at_epoch)" if RESONANCE in spans.columns else "at_epoch"
    )
    orbits = evaluate_blocks(
        spans,
        *_ORBIT_BLOCKS,
        keep={*keep, *get_referenced_names(_LEGS, {"reached": _LEG_SCAN_EXPR})},
    )
    legs = add_working_columns(
        add_working_columns(orbits, _LEGS | {"given": initial_state}).drop(RESONANCE),
        {"reached": _LEG_SCAN_EXPR},
    )
    return assign(legs, _LEG_TICKS)


def resonance_states(spans: DataFrame) -> DataFrame:
    """Split each deep-space orbit's span into one row per leg, with the integrator state in ``resonance``."""
    return drop_working_columns(
        assign(_split_spans_by_leg(spans, keep=()), {RESONANCE: "reached"})
    )


def with_coefficients(spans: DataFrame) -> DataFrame:
    """Split each span into one row per leg and add the working columns that :func:`with_state` needs at its ticks."""
    legs = _split_spans_by_leg(
        spans, keep=get_referenced_names(_LEG_RATES, *SAMPLE_BLOCKS)
    )
    return evaluate_blocks(
        legs, _LEG_START | _LEG_RATES, keep=get_referenced_names(*SAMPLE_BLOCKS)
    )


def timestamp_to_leg(ts: Column | str) -> Column:
    """Return the index of the 12-hour interval that contains ``ts``, counted from ``epoch``."""
    return floor_div(F.unix_micros(ts) - F.unix_micros("epoch"), LEG_US)


def with_leg_coefficients(orbits: DataFrame) -> DataFrame:
    """Add the working columns that :func:`with_state` needs for any timestamp within each row's ``leg_no``."""
    midpoint_us = F.unix_micros("epoch") + F.col("leg_no") * LEG_US + LEG_US // 2
    return with_coefficients(with_span(orbits, midpoint_us, 1, 0, 1)).drop(*SPAN)


def with_state(samples: DataFrame, state: Sequence[str] = STATE_COLS) -> DataFrame:
    """Replace the coefficients with ``tsince_min``, ``error`` and the requested TEME ``state`` columns at ``ts``."""
    return solve(samples, *SAMPLE_BLOCKS, results=near_earth.state_columns(state))
