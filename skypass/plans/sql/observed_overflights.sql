WITH $fixes, $boxes
SELECT region_id, object_id, count(*) AS n_fixes, count(DISTINCT make_timestamp(us)::DATE) AS n_days,
    make_timestamp(min(us)) AS first_ts, make_timestamp(max(us)) AS last_ts, min(alt_km) AS min_alt_km
FROM fixes JOIN boxes ON $in_box
GROUP BY region_id, object_id
