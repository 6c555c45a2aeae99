WITH $catalog,
points AS (
    SELECT point_id, epoch_us(date_trunc('minute', make_timestamp(epoch_us(ts)))) AS us, 0 AS height, $place
    FROM (SELECT * FROM ground_points WHERE lat_deg BETWEEN -90 AND 90 AND lon_deg BETWEEN -180 AND 180)
    WHERE ts IS NOT NULL
),
samples AS (SELECT source, rec_no, sat_id, $elements, us FROM orbits, (SELECT DISTINCT us FROM points)),
$states, $located,
nearest AS (
    SELECT point_id, source, rec_no, sat_id, sqrt((xe - px) ^ 2 + (ye - py) ^ 2 + (z_km - pz) ^ 2) AS range_km
    FROM points JOIN located USING (us)
    WHERE range_km <= 2000
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY range_km, source, rec_no) = 1
)
SELECT point_id, make_timestamp(us) AS tick_ts, source, rec_no, sat_id, range_km
FROM points LEFT JOIN nearest USING (point_id)
