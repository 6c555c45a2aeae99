-- states: the SGP4 model, in its published form, for samples of an orbit and a time in microseconds (us).
inputs AS (
    SELECT *, (us - epoch_us) / 6e7 AS _t, eccentricity AS _e, bstar AS _b, radians(mean_anomaly_deg) AS _m0,
        radians(arg_perigee_deg) AS _w0, nullif(mean_motion_rev_day, 0) * 2 * pi() / 1440 AS _n0,
        cos(radians(inclination_deg)) AS _c, sin(radians(inclination_deg)) AS _s, 1 - _e ^ 2 AS _b2,
        3 * _c ^ 2 - 1 AS _q, 6378.135e0 AS _re, 60 / sqrt(_re ^ 3 / 398600.8) AS _ke,
        1.082616e-3 AS _j2, -2.53881e-6 AS _j3, -1.65597e-6 AS _j4
    FROM samples
),
kozai AS (
    SELECT *, (_ke / _n0) ^ (2 / 3) AS _a1, 0.75 * _j2 * _q / _b2 ^ 1.5 AS _d, _d / _a1 ^ 2 AS _d1,
        _n0 / (1 + _d / (_a1 * (1 - _d1 / 3 - _d1 ^ 2 - 134 * _d1 ^ 3 / 81)) ^ 2) AS _n
    FROM inputs
),
heights AS (
    SELECT *, (_ke / _n) ^ (2 / 3) AS _a, (_a * (1 - _e) - 1) * _re AS _hp, if(_hp >= 220, 1, 0) AS _full,
        greatest(20, least(78, _hp - 78)) AS _sk, 1 + _sk / _re AS _sr, 1 / (_a - _sr) AS _xi, _a * _e * _xi AS _eta
    FROM kozai
),
drag AS (
    SELECT *, abs(1 - _eta ^ 2) AS _psi, (_xi * (120 - _sk) / _re) ^ 4 AS _k0, _k0 / _psi ^ 3.5 AS _k1,
        _b * _k1 * _n * (_a * (1 + 1.5 * _eta ^ 2 + _e * _eta * (4 + _eta ^ 2))
            + 0.375 * _j2 * _xi / _psi * _q * (8 + 3 * _eta ^ 2 * (8 + _eta ^ 2))) AS _c1,
        if(_e > 1e-4, -2 * _k0 * _xi * (_j3 / _j2) * _n * _s / _e, 0) AS _c3,
        -3 * _q * (1 - 2 * _e * _eta + _eta ^ 2 * (1.5 - 0.5 * _e * _eta))
            + 0.75 * _s ^ 2 * (2 * _eta ^ 2 - _e * _eta * (1 + _eta ^ 2)) * cos(2 * _w0) AS _k2,
        2 * _n * _k1 * _a * _b2
            * (_eta * (2 + 0.5 * _eta ^ 2) + _e * (0.5 + 2 * _eta ^ 2) - _j2 * _xi * _k2 / (_a * _psi)) AS _c4,
        2 * _k1 * _a * _b2 * (1 + 2.75 * (_eta ^ 2 + _e * _eta) + _e * _eta ^ 3) AS _c5,
        1.5 * _j2 * _n / (_a * _b2) ^ 2 AS _g1, 0.5 * _g1 * _j2 / (_a * _b2) ^ 2 AS _g2,
        -0.46875 * _j4 * _n / (_a * _b2) ^ 4 AS _g3
    FROM heights
),
rates AS (
    SELECT *,
        _m0 + _t * (_n + sqrt(_b2) * (0.5 * _g1 * _q + 0.0625 * _g2 * (13 - 78 * _c ^ 2 + 137 * _c ^ 4))) AS _mdf,
        -0.5 * _g1 * (1 - 5 * _c ^ 2) + 0.0625 * _g2 * (7 - 114 * _c ^ 2 + 395 * _c ^ 4)
            + _g3 * (3 - 36 * _c ^ 2 + 49 * _c ^ 4) AS _wdot,
        _c * (-_g1 + 0.5 * _g2 * (4 - 19 * _c ^ 2) + 2 * _g3 * (3 - 7 * _c ^ 2)) AS _odot,
        if(_e > 1e-4, -(2 / 3) * _k0 * _b / (_e * _eta), 0) AS _mcf,
        4 * _a * _xi * _c1 ^ 2 AS _d2, (17 * _a + _sr) * _d2 * _xi * _c1 / 3 AS _d3,
        (221 * _a + 31 * _sr) * _d2 * _a * _xi ^ 2 * _c1 ^ 2 / 6 AS _d4
    FROM drag
),
secular AS (
    SELECT *,
        _full * (_b * _c3 * cos(_w0) * _t + _mcf * ((1 + _eta * cos(_mdf)) ^ 3 - (1 + _eta * cos(_m0)) ^ 3)) AS _dm,
        _mdf + _dm AS _m, _w0 + _wdot * _t - _dm AS _w,
        radians(raan_deg) + _odot * _t - 3.5 * _b2 * _g1 * _c * _c1 * _t ^ 2 AS _o,
        _a * (1 - _c1 * _t - _full * (_d2 * _t ^ 2 + _d3 * _t ^ 3 + _d4 * _t ^ 4)) ^ 2 AS _am,
        _e - _b * _c4 * _t - _full * _b * _c5 * (sin(_m) - sin(_m0)) AS _eraw,
        1.5 * _c1 * _t ^ 2 + _full * ((_d2 + 2 * _c1 ^ 2) * _t ^ 3
            + 0.25 * (3 * _d3 + _c1 * (12 * _d2 + 10 * _c1 ^ 2)) * _t ^ 4
            + 0.2 * (3 * _d4 + 12 * _c1 * _d3 + 6 * _d2 ^ 2 + 15 * _c1 ^ 2 * (2 * _d2 + _c1 ^ 2)) * _t ^ 5) AS _l
    FROM rates
),
kepler0 AS (
    SELECT *, if(_eraw < 1, greatest(_eraw, 1e-6), NULL) AS _em, _em * cos(_w) AS _ax,
        _em * sin(_w) - 0.5 * (_j3 / _j2) * _s / (_am * (1 - _em ^ 2)) AS _ay,
        fmod(_m + _w + _n * _l - 0.25 * (_j3 / _j2) * _s * (3 + 5 * _c) / greatest(1 + _c, 1.5e-12)
            * _ax / (_am * (1 - _em ^ 2)), 2 * pi()) AS _u,
        _u AS _ea
    FROM secular
),
kepler1 AS (SELECT * REPLACE ($newton_step AS _ea) FROM kepler0),
kepler2 AS (SELECT * REPLACE ($newton_step AS _ea) FROM kepler1),
kepler3 AS (SELECT * REPLACE ($newton_step AS _ea) FROM kepler2),
kepler4 AS (SELECT * REPLACE ($newton_step AS _ea) FROM kepler3),
kepler5 AS (SELECT * REPLACE ($newton_step AS _ea) FROM kepler4),
kepler6 AS (SELECT * REPLACE ($newton_step AS _ea) FROM kepler5),
kepler7 AS (SELECT * REPLACE ($newton_step AS _ea) FROM kepler6),
kepler8 AS (SELECT * REPLACE ($newton_step AS _ea) FROM kepler7),
kepler9 AS (SELECT * REPLACE ($newton_step AS _ea) FROM kepler8),
kepler10 AS (SELECT * REPLACE ($newton_step AS _ea) FROM kepler9),
in_plane AS (
    SELECT *, _ax * sin(_ea) - _ay * cos(_ea) AS _es, _am * (1 - _ax * cos(_ea) - _ay * sin(_ea)) AS _rl,
        _am * (1 - _ax ^ 2 - _ay ^ 2) AS _pl, sqrt(abs(_pl) / _am) AS _bl,
        atan2(sin(_ea) - _ay - _ax * _es / (1 + _bl), cos(_ea) - _ax + _ay * _es / (1 + _bl)) AS _u0,
        0.5 * _j2 / _pl AS _h1, _h1 / _pl AS _h2
    FROM kepler10
),
short_period AS (
    SELECT *, _rl * (1 - 1.5 * _h2 * _bl * _q) + 0.5 * _h1 * _s ^ 2 * cos(2 * _u0) AS _r,
        _u0 - 0.25 * _h2 * (7 * _c ^ 2 - 1) * sin(2 * _u0) AS _uk, _o + 1.5 * _h2 * _c * sin(2 * _u0) AS _ok,
        radians(inclination_deg) + 1.5 * _h2 * _c * _s * cos(2 * _u0) AS _ik,
        sqrt(_am) * _es / _rl - _h1 * _s ^ 2 * sin(2 * _u0) / _am ^ 1.5 AS _rd,
        sqrt(abs(_pl)) / _rl + _h1 * (_s ^ 2 * cos(2 * _u0) + 1.5 * _q) / _am ^ 1.5 AS _rf
    FROM in_plane
),
oriented AS (
    SELECT *, _t AS tsince_min,
        CASE WHEN mean_motion_rev_day = 0 THEN 2 WHEN 2 * pi() / _n >= 225 THEN 100
            WHEN _eraw >= 1 OR _eraw < -0.001 THEN 1 WHEN _pl < 0 THEN 4 WHEN _r < 1 THEN 6 ELSE 0 END AS error,
        cos(_ok) * cos(_uk) - sin(_ok) * cos(_ik) * sin(_uk) AS _px,
        -cos(_ok) * sin(_uk) - sin(_ok) * cos(_ik) * cos(_uk) AS _qx,
        sin(_ok) * cos(_uk) + cos(_ok) * cos(_ik) * sin(_uk) AS _py,
        -sin(_ok) * sin(_uk) + cos(_ok) * cos(_ik) * cos(_uk) AS _qy,
        sin(_ik) * sin(_uk) AS _pz, sin(_ik) * cos(_uk) AS _qz
    FROM short_period
),
states AS MATERIALIZED (
    SELECT COLUMNS('^[^_].*'), make_timestamp(us) AS ts,
        _km * _r * _px AS x_km, _km * _r * _py AS y_km, _km * _r * _pz AS z_km,
        _km * _ke / 60 * (_rd * _px + _rf * _qx) AS vx_kms,
        _km * _ke / 60 * (_rd * _py + _rf * _qy) AS vy_kms,
        _km * _ke / 60 * (_rd * _pz + _rf * _qz) AS vz_kms
    FROM (SELECT *, if(error = 0, _re, NULL) AS _km FROM oriented)
)
