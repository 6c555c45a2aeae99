WITH $feed,
points AS (SELECT object_id, (epoch_us - $start) / $day AS x, axis_km AS y FROM versions WHERE axis_km IS NOT NULL),
centred AS (
    SELECT *, x - avg(x) OVER object AS dx, y - avg(y) OVER object AS dy
    FROM points WINDOW object AS (PARTITION BY object_id)
)
SELECT object_id, count(*) AS n_versions, if(min(y) = max(y), 0, sum(dx * dy) / sum(dx * dx)) AS slope_km_day,
    avg(y) - slope_km_day * avg(x) AS axis_at_t0_km,
    if(min(y) = max(y), NULL, sum(dx * dy) ^ 2 / sum(dx * dx) / sum(dy * dy)) AS r_squared
FROM centred
GROUP BY object_id
HAVING count(*) >= 3
