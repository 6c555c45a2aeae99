WITH $fixes
SELECT fix_id, object_id, make_timestamp(us) AS ts, frame, lat_deg, lon_deg, alt_km FROM fixes
