-- hits: each record's samples of the first day, once per box that holds them.
grid(step_s, n_ticks) AS (VALUES (60, 1440)),
$catalog_on_grid,
$boxes,
hits AS (SELECT * FROM located JOIN boxes ON $in_box)
