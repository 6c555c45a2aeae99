WITH $feed
SELECT object_id, epoch, set_id, lag(epoch) OVER history AS prev_epoch, lag(set_id) OVER history AS prev_set_id,
    axis_km - lag(axis_km) OVER history AS rise_km
FROM versions
WHERE axis_km IS NOT NULL
WINDOW history AS (PARTITION BY object_id ORDER BY epoch)
QUALIFY rise_km > 1
