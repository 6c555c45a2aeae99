WITH grid(step_s, n_ticks) AS (VALUES (3600, 1440)), $catalog_on_grid,
failures AS (SELECT * FROM states WHERE error != 0 QUALIFY tick = min(tick) OVER (PARTITION BY source, rec_no))
SELECT f.source, f.rec_no, f.sat_id, f.ts AS fail_ts, f.error, alt_km AS last_alt_km
FROM failures f JOIN located l ON l.source = f.source AND l.rec_no = f.rec_no AND l.tick = f.tick - 1
