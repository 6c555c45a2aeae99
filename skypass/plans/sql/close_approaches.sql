WITH $feed,
samples AS (SELECT object_id, $elements, $start + unnest(range(1440)) * 60000000 AS us FROM known_at_start),
$states,
slabs AS (SELECT object_id, ts, x_km, y_km, z_km, floor(x_km / 10) AS slab FROM states WHERE error = 0),
meetings AS (
    SELECT DISTINCT a.object_id AS object_a, b.object_id AS object_b, ts,
        sqrt((a.x_km - b.x_km) ^ 2 + (a.y_km - b.y_km) ^ 2 + (a.z_km - b.z_km) ^ 2) AS km
    FROM slabs a JOIN (SELECT * REPLACE (slab + unnest([-1, 0, 1]) AS slab) FROM slabs) b USING (ts, slab)
    WHERE a.object_id < b.object_id AND km <= 10
)
SELECT object_a, object_b, count(*) AS n_ticks, min(km) AS min_distance_km, min(ts) AS first_ts, max(ts) AS last_ts
FROM meetings
GROUP BY ALL
