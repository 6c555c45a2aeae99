SELECT point_id, make_timestamp(epoch_us(ts)) AS ts, lat_deg, lon_deg
FROM ground_points
WHERE lat_deg BETWEEN -30 AND 70 AND lon_deg BETWEEN -150 AND 100
