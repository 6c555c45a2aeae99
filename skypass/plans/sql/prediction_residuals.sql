WITH $fix_predictions
SELECT fix_id, object_id, make_timestamp(fixes.us) AS ts, set_id, tsince_min, error, $miss AS miss_km
FROM fixes LEFT JOIN states USING (fix_id)
