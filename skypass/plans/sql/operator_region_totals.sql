WITH $feed, $boxes,
samples AS (
    SELECT object_id, coalesce(nullif(lower(trim(operator_name, ' ')), ''), 'unknown') AS operator_name, $elements,
        $start + unnest(range(1440)) * 60000000 AS us
    FROM known_at_start LEFT JOIN space_objects USING (object_id)
),
$states, $located
SELECT operator_name, region_id, count(DISTINCT (object_id, us)) AS n_hits, count(DISTINCT object_id) AS n_objects
FROM located JOIN boxes ON $in_box
GROUP BY CUBE (operator_name, region_id)
HAVING count(*) > 0
