WITH grid(step_s, n_ticks) AS (VALUES (300, 1440)), $catalog_on_grid
SELECT ts::DATE AS day, error, count(*) AS n_samples, count(DISTINCT (source, rec_no)) AS n_records
FROM states
GROUP BY ALL
