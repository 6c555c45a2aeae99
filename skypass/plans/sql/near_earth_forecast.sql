WITH grid(step_s, n_ticks) AS (VALUES (300, 1440)), $catalog_on_grid, $boxes
SELECT source, rec_no, sat_id, $hit FROM located WHERE $in_any_box
