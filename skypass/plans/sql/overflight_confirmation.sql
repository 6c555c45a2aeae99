WITH $fix_predictions, $located, $boxes,
seen AS (SELECT region_id, fix_id, true AS observed FROM fixes SEMI JOIN located USING (fix_id) JOIN boxes ON $in_box),
foreseen AS (SELECT region_id, fix_id, true AS predicted FROM located JOIN boxes ON $in_box)
SELECT region_id, count(*) FILTER (observed AND predicted) AS n_both,
    count(observed) - n_both AS n_observed_only, count(predicted) - n_both AS n_predicted_only,
    n_both / nullif(count(fix_id), 0) AS agreement
FROM boxes LEFT JOIN (SELECT * FROM seen FULL JOIN foreseen USING (region_id, fix_id)) USING (region_id)
GROUP BY region_id
