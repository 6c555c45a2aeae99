WITH $feed
SELECT object_id, object_name, if(set_id IS NULL, 'missing', 'stale') AS status, set_id, epoch,
    ($start - epoch_us) / $day AS age_days
FROM space_objects LEFT JOIN known_at_start USING (object_id)
WHERE set_id IS NULL OR epoch_us < $start - 3 * $day
