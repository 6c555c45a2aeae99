WITH $feed, $boxes,
samples AS (
    SELECT object_id, set_id, $elements, $start + tick * 300000000 AS us
    FROM known_versions JOIN range(1440) t(tick) ON days_later = if(tick < 288, 0, 1)
),
$states, $located
SELECT object_id, ts, set_id, lat_deg, lon_deg, alt_km FROM located WHERE $in_any_box
