requests AS MATERIALIZED (
    SELECT *, epoch_us(start_ts) AS start_us, try_cast(round(step_seconds * 1e6) AS BIGINT) AS step_us,
        try_cast(round(span_days * $day) AS BIGINT) AS span_us,
        CASE WHEN step_us > 0 THEN if(span_us <= 0, 0, (span_us + step_us - 1) // step_us) END AS n_ticks,
        CASE WHEN n_ticks IS NULL THEN 'bad_grid'
            WHEN source NOT IN (SELECT source FROM catalog_files) THEN 'unknown_source'
            WHEN regions IS NULL OR len([1 FOR corners IN regions IF $region_status != 'ok']) > 0 THEN 'bad_region'
            ELSE 'ok' END AS status
    FROM run_requests
)
