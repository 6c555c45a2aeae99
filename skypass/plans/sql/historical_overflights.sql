WITH $feed, $boxes,
wanted AS (SELECT DISTINCT object_id, $start + tick * 300000000 AS us FROM current_versions, range(1440) t(tick)),
samples AS (
    SELECT wanted.object_id, set_id, $elements, us
    FROM wanted ASOF JOIN versions ON wanted.object_id = versions.object_id AND us >= epoch_us
),
$states, $located
SELECT object_id, ts::DATE AS day, count(*) AS n_samples, count(DISTINCT set_id) AS n_versions,
    count(*) FILTER (error != 0) AS n_failed, count(alt_km) AS n_hits
FROM states LEFT JOIN (SELECT object_id, us, alt_km FROM located WHERE $in_any_box) USING (object_id, us)
GROUP BY ALL
