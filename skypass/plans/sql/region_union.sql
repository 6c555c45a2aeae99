WITH regions AS (
    SELECT -1 AS set_no, NULL::BIGINT AS request_id, corners FROM watch_regions
    UNION ALL
    SELECT dense_rank() OVER (ORDER BY request_id), request_id, unnest(regions) FROM run_requests
),
boxes AS MATERIALIZED (SELECT DISTINCT set_no, request_id, $bounds FROM regions WHERE $region_status = 'ok'),
lats AS (SELECT DISTINCT set_no, unnest([min_lat, max_lat]) AS south FROM boxes),
lons AS (SELECT DISTINCT set_no, unnest([min_lon, max_lon]) AS west FROM boxes),
bands AS (
    SELECT *, lead(south) OVER w AS north, rank() OVER w AS i FROM lats WINDOW w AS (PARTITION BY set_no ORDER BY south)
),
strips AS (
    SELECT *, lead(west) OVER w AS east, rank() OVER w AS j FROM lons WINDOW w AS (PARTITION BY set_no ORDER BY west)
),
-- The cells of the grid of all of a set's edges that lie in one of its boxes.
cells AS MATERIALIZED (
    SELECT DISTINCT set_no, request_id, i, j, south, north, west, east
    FROM bands JOIN strips USING (set_no) JOIN boxes USING (set_no)
    WHERE min_lat <= south AND north <= max_lat AND min_lon <= west AND east <= max_lon
),
intervals AS (
    SELECT request_id, i, south, north, min(west) AS min_lon, max(east) AS max_lon
    FROM (SELECT *, j - rank() OVER (PARTITION BY set_no, i ORDER BY j) AS run FROM cells)
    GROUP BY request_id, i, south, north, run
),
-- A line or point is covered if every edge value on it, with the step to the next one, lies on a cell.
steps AS (
    SELECT boxes.*, south, west,
        coalesce(lead(south) OVER along, south) AS north, coalesce(lead(west) OVER along, west) AS east
    FROM boxes JOIN lats USING (set_no) JOIN lons USING (set_no)
    WHERE (min_lat = max_lat OR min_lon = max_lon)
        AND south BETWEEN min_lat AND max_lat AND west BETWEEN min_lon AND max_lon
    WINDOW along AS (PARTITION BY set_no, min_lat, max_lat, min_lon, max_lon ORDER BY south, west)
),
pieces AS (
    SELECT request_id, min(south) AS min_lat, max(north) AS max_lat, min_lon, max_lon
    FROM (SELECT *, i - rank() OVER (PARTITION BY request_id, min_lon, max_lon ORDER BY i) AS run FROM intervals)
    GROUP BY request_id, min_lon, max_lon, run
    UNION
    SELECT request_id, min_lat, max_lat, min_lon, max_lon
    FROM steps s ANTI JOIN cells c
        ON c.set_no = s.set_no AND c.south <= s.south AND s.north <= c.north AND c.west <= s.west AND s.east <= c.east
)
SELECT *, 6378.137e0 ^ 2 * radians(least(greatest(max_lon, -180), 180) - least(greatest(min_lon, -180), 180))
    * (sin(radians(least(greatest(max_lat, -90), 90))) - sin(radians(least(greatest(min_lat, -90), 90)))) AS area_km2
FROM pieces
