boxes AS MATERIALIZED (SELECT region_id, corners, $bounds FROM watch_regions WHERE $region_status = 'ok')
