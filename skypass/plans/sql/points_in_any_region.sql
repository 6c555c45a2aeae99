WITH $boxes
SELECT point_id, make_timestamp(epoch_us(ts)) AS ts, lat_deg, lon_deg FROM ground_points WHERE $in_any_box
