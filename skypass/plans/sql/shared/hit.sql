ts, x_km, y_km, z_km, vx_kms, vy_kms, vz_kms, lat_deg, lon_deg, alt_km
