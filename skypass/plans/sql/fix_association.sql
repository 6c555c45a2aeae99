WITH $feed, $fixes,
unnamed AS (SELECT fix_id, us, mx, my, mz FROM measurements WHERE object_id IS NULL),
samples AS (SELECT unnamed.*, object_id, $elements FROM unnamed, current_versions),
$states,
matches AS (SELECT fix_id, object_id, $miss AS km FROM states WHERE km <= 25)
SELECT fix_id, make_timestamp(us) AS ts, count(km) AS n_candidates,
    first(object_id ORDER BY km, object_id) AS object_id, min(km) AS distance_km
FROM unnamed LEFT JOIN matches USING (fix_id)
GROUP BY fix_id, us
