-- misses: each pair of an object's versions less than seven days apart, compared at the later epoch.
$feed,
samples AS (
    SELECT earlier.*, later.set_id AS later_set_id, later.epoch_us AS us
    FROM (SELECT object_id, set_id, $elements FROM versions) earlier JOIN versions later USING (object_id)
    WHERE later.epoch_us >= earlier.epoch_us AND later.epoch_us < earlier.epoch_us + 7 * $day
),
$states,
misses AS (
    SELECT a.object_id, a.set_id, a.later_set_id, (a.us - a.epoch_us) / $day AS age_days,
        sqrt((a.x_km - b.x_km) ^ 2 + (a.y_km - b.y_km) ^ 2 + (a.z_km - b.z_km) ^ 2) AS miss_km
    FROM states a JOIN states b ON b.set_id = a.later_set_id AND b.later_set_id = a.later_set_id
    WHERE a.set_id != a.later_set_id AND a.error = 0 AND b.error = 0
)
