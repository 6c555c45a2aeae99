WITH $feed,
copies AS (SELECT set_id, count(*) AS n FROM element_sets GROUP BY ALL)
SELECT coalesce(nullif(lower(trim(c.provider, ' ')), ''), 'unknown') AS provider,
    make_timestamp(c.received_us)::DATE AS day, sum(n)::BIGINT AS n_rows, count(*) AS n_sets,
    count(reject_reason) AS n_rejected, count(*) FILTER (NOT o.checksum_ok) AS n_bad_checksum,
    count(*) FILTER (o.received_us - epoch_us > $day) AS n_late, max(o.received_us - epoch_us) / 36e8 AS max_delay_hours
FROM checked c JOIN copies USING (set_id) LEFT JOIN orbits o USING (set_id)
GROUP BY 1, 2
