bowring AS (
    SELECT *, 6378.137e0 AS _ae, 1 / 298.257223563 AS _f, _f * (2 - _f) AS _e2, sqrt(xe ^ 2 + ye ^ 2) AS _p,
        atan2(z_km, (1 - _f) * _p) AS _beta0,
        atan2(z_km + _e2 * _ae / (1 - _f) * sin(_beta0) ^ 3, _p - _e2 * _ae * cos(_beta0) ^ 3) AS _lat0
    FROM turned
),
latitudes AS (
    SELECT *, atan2((1 - _f) * sin(_lat0), cos(_lat0)) AS _beta1,
        atan2(z_km + _e2 * _ae / (1 - _f) * sin(_beta1) ^ 3, _p - _e2 * _ae * cos(_beta1) ^ 3) AS _lat
    FROM bowring
),
located AS MATERIALIZED (
    SELECT COLUMNS('^[^_].*'), degrees(_lat) AS lat_deg, if(_p = 0, 0, degrees(atan2(ye, xe))) AS lon_deg,
        _p * cos(_lat) + z_km * sin(_lat) - _ae * sqrt(1 - _e2 * sin(_lat) ^ 2) AS alt_km
    FROM latitudes
)
