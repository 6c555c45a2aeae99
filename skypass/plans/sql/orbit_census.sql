WITH $feed,
binned AS (
    SELECT *, (floor((axis_km * (1 - eccentricity) - 6378.135) / 100) * 100)::BIGINT AS shell_km,
        (floor(inclination_deg / 10) * 10)::INT AS band_deg
    FROM current_versions WHERE axis_km IS NOT NULL
)
SELECT shell_km, band_deg, count(*) AS n_objects, avg(eccentricity) AS mean_eccentricity,
    max(axis_km * (1 + eccentricity) - 6378.135) AS max_apogee_km
FROM binned
GROUP BY ROLLUP (shell_km, band_deg)
HAVING count(*) > 0
