cos(radians(lat_deg)) * cos(radians(lon_deg)) AS ux, cos(radians(lat_deg)) * sin(radians(lon_deg)) AS uy,
sin(radians(lat_deg)) AS uz, (2 - 1 / 298.257223563) / 298.257223563 AS e2,
6378.137 / sqrt(1 - e2 * uz ^ 2) AS normal_km,
(normal_km + height) * ux AS px, (normal_km + height) * uy AS py, (normal_km * (1 - e2) + height) * uz AS pz
