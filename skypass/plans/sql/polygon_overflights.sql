-- The hull of four points is the union of their four triangles.
WITH $day_hits,
triangles AS (
    SELECT region_id, corners[i] AS a, corners[j] AS b, corners[k] AS c
    FROM boxes, (VALUES (1, 2, 3), (1, 2, 4), (1, 3, 4), (2, 3, 4)) t(i, j, k)
),
sides AS (
    SELECT region_id, source, rec_no, sat_id, tick,
        (b.lon - a.lon) * (lat_deg - a.lat) - (b.lat - a.lat) * (lon_deg - a.lon) AS ab,
        (c.lon - b.lon) * (lat_deg - b.lat) - (c.lat - b.lat) * (lon_deg - b.lon) AS bc,
        (a.lon - c.lon) * (lat_deg - c.lat) - (a.lat - c.lat) * (lon_deg - c.lon) AS ca,
        lat_deg BETWEEN least(a.lat, b.lat, c.lat) AND greatest(a.lat, b.lat, c.lat)
            AND lon_deg BETWEEN least(a.lon, b.lon, c.lon) AND greatest(a.lon, b.lon, c.lon) AS in_bounds
    FROM hits JOIN triangles USING (region_id)
)
SELECT region_id, source, rec_no, sat_id, count(DISTINCT tick) AS n_box_hits,
    count(DISTINCT tick) FILTER (in_bounds AND (least(ab, bc, ca) >= 0 OR greatest(ab, bc, ca) <= 0)) AS n_shape_hits
FROM sides
GROUP BY ALL
