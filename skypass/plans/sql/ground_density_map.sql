WITH grid(step_s, n_ticks) AS (VALUES (60, 1440)), $catalog_on_grid
SELECT least(floor(lat_deg / 5) * 5, 85)::INT AS cell_lat, least(floor(lon_deg / 5) * 5, 175)::INT AS cell_lon,
    count(*) AS n_samples, count(DISTINCT (source, rec_no)) AS n_records, min(alt_km) AS min_alt_km,
    avg(alt_km) AS mean_alt_km
FROM located
GROUP BY ALL
