WITH $version_misses
SELECT floor(age_days)::INT AS age_days, count(*) AS n_pairs, avg(miss_km) AS mean_km,
    quantile_cont(miss_km, 0.5) AS p50_km, quantile_cont(miss_km, 0.95) AS p95_km, max(miss_km) AS max_km
FROM misses
GROUP BY 1
