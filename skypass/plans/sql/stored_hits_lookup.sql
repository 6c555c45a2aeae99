WITH grid(step_s, n_ticks) AS (VALUES (300, 1440)), $catalog_on_grid, $boxes
SELECT source, rec_no, sat_id, count(*) AS n_hits, min(ts) AS first_ts, max(ts) AS last_ts, min(alt_km) AS min_alt_km
FROM located
WHERE ts >= '2024-01-02 18:00:00' AND ts < '2024-01-03 06:00:00' AND lat_deg BETWEEN 60 AND 90 AND $in_any_box
GROUP BY ALL
