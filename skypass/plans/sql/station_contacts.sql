WITH grid(step_s, n_ticks) AS (VALUES (60, 1440)), $catalog_on_grid,
sites AS (
    SELECT station_id, if(isfinite(min_elevation_deg), min_elevation_deg, 0) AS lowest,
        if(isfinite(alt_km), alt_km, 0) AS height, $place
    FROM (SELECT * FROM ground_stations WHERE lat_deg BETWEEN -90 AND 90 AND lon_deg BETWEEN -180 AND 180)
),
sightings AS (
    SELECT station_id, source, rec_no, sat_id, tick, ts, sqrt((xe - px) ^ 2 + (ye - py) ^ 2 + (z_km - pz) ^ 2) AS km,
        degrees(asin(((xe - px) * ux + (ye - py) * uy + (z_km - pz) * uz) / km)) AS elevation
    FROM located, sites
    WHERE elevation >= lowest
),
runs AS (
    SELECT *, tick - row_number() OVER (PARTITION BY station_id, source, rec_no ORDER BY tick) AS run FROM sightings
)
SELECT station_id, source, rec_no, sat_id, min(ts) AS rise_ts, max(ts) AS set_ts, count(*) AS n_ticks,
    max(elevation) AS max_elevation_deg, min(km) AS min_range_km
FROM runs
GROUP BY station_id, source, rec_no, sat_id, run
