WITH $catalog, $requests,
samples AS (
    SELECT request_id, rec_no, sat_id, $elements, start_us + unnest(range(n_ticks)) * step_us AS us
    FROM requests JOIN orbits USING (source)
    WHERE status = 'ok' AND (max_records IS NULL OR rec_no < max_records)
),
$states, $located,
boxes AS (SELECT request_id, $bounds FROM (SELECT request_id, unnest(regions) AS corners FROM requests))
SELECT request_id, rec_no, sat_id, $hit
FROM located SEMI JOIN boxes ON located.request_id = boxes.request_id AND $in_box
