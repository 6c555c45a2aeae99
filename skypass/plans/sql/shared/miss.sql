sqrt((x_km - mx) ^ 2 + (y_km - my) ^ 2 + (z_km - mz) ^ 2)
