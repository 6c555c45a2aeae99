WITH grid(step_s, n_ticks) AS (VALUES (60, 1440)), $catalog_on_grid,
steps AS (
    SELECT b.source, b.rec_no, b.sat_id, b.ts,
        2 * 6378.137 * asin(sqrt(sin(radians(b.lat_deg - a.lat_deg) / 2) ^ 2
            + cos(radians(a.lat_deg)) * cos(radians(b.lat_deg)) * sin(radians(b.lon_deg - a.lon_deg) / 2) ^ 2)) AS km
    FROM located b LEFT JOIN located a
        ON a.source = b.source AND a.rec_no = b.rec_no AND a.tick = b.tick - 1 AND abs(a.lon_deg - b.lon_deg) <= 180
),
numbered AS (
    SELECT *, (count(*) FILTER (km IS NULL) OVER (PARTITION BY source, rec_no ORDER BY ts))::INT AS segment_no
    FROM steps
)
SELECT source, rec_no, sat_id, segment_no, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_points,
    coalesce(sum(km), 0) AS length_km
FROM numbered
GROUP BY source, rec_no, sat_id, segment_no
