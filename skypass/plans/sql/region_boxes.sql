WITH regions AS (
    SELECT 'watch' AS origin, region_id AS owner_id, 0 AS region_no, corners FROM watch_regions
    UNION ALL
    SELECT 'request', request_id, (generate_subscripts(regions, 1) - 1)::INT, unnest(regions) FROM run_requests
),
judged AS (SELECT *, $region_status AS status FROM regions)
SELECT origin, owner_id, region_no, status, $bounds
FROM (SELECT * REPLACE (if(status = 'ok', corners, NULL) AS corners) FROM judged)
