WITH $day_hits,
runs AS (SELECT *, tick - row_number() OVER (PARTITION BY region_id, source, rec_no ORDER BY tick) AS run FROM hits)
SELECT region_id, source, rec_no, sat_id, min(ts) AS entry_ts, max(ts) AS exit_ts, count(*) AS n_ticks,
    min(alt_km) AS min_alt_km, bool_or(tick IN (0, 1439)) AS clipped
FROM runs
GROUP BY region_id, source, rec_no, sat_id, run
