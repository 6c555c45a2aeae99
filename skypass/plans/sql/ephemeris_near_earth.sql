WITH grid(step_s, n_ticks) AS (VALUES (60, 180)), $catalog_on_grid
SELECT source, rec_no, sat_id, ts, tsince_min, error, x_km, y_km, z_km, vx_kms, vy_kms, vz_kms FROM states
