WITH $feed, samples AS (SELECT *, epoch_us AS us FROM orbits), $states
SELECT set_id, object_id, sat_id, epoch, error, x_km, y_km, z_km, vx_kms, vy_kms, vz_kms FROM states
