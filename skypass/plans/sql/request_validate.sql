WITH $catalog, $requests,
sizes AS (
    SELECT request_id, n_ticks, len(regions)::INT AS n_regions,
        count(rec_no) FILTER (max_records IS NULL OR rec_no < max_records) AS n_records
    FROM requests LEFT JOIN orbits USING (source)
    WHERE status = 'ok'
    GROUP BY ALL
)
SELECT request_id, status, sizes.n_ticks, n_regions, n_records, n_records * sizes.n_ticks AS n_samples
FROM requests LEFT JOIN sizes USING (request_id)
