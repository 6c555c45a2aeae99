WITH $feed,
listed AS (SELECT * FROM known_versions WHERE epoch_us >= $start + (days_later - 7) * $day)
SELECT object_id,
    CASE WHEN a.set_id IS NULL THEN 'added' WHEN b.set_id IS NULL THEN 'dropped'
        WHEN a.epoch != b.epoch THEN 'updated' ELSE 'reissued' END AS change,
    a.set_id AS old_set_id, b.set_id AS new_set_id, a.epoch AS old_epoch, b.epoch AS new_epoch
FROM (SELECT * FROM listed WHERE days_later = 0) a
FULL JOIN (SELECT * FROM listed WHERE days_later = 1) b USING (object_id)
WHERE a.set_id IS DISTINCT FROM b.set_id
