WITH $fixes,
counted AS (SELECT * FROM fixes QUALIFY fix_id = max(fix_id) OVER (PARTITION BY object_id, us)),
steps AS (SELECT *, lead(counted) OVER (PARTITION BY object_id ORDER BY us) AS later FROM counted),
marks AS (
    SELECT *, unnest(range((us // 60000000 + 1) * 60000000, later.us, 60000000)) AS mark
    FROM steps WHERE later.us - us <= 90000000
)
SELECT object_id, make_timestamp(us) AS ts, mx AS x_km, my AS y_km, mz AS z_km, false AS interpolated
FROM counted WHERE us % 60000000 = 0
UNION ALL
SELECT object_id, make_timestamp(mark),
    mx + (later.mx - mx) * w, my + (later.my - my) * w, mz + (later.mz - mz) * w, true
FROM (SELECT *, (mark - us) / (later.us - us) AS w FROM marks)
