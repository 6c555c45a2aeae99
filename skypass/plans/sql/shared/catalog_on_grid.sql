-- Every accepted catalogue record at every tick of grid(step_s, n_ticks).
$catalog,
ticks AS (SELECT tick, $start + tick * step_s * 1000000 AS us FROM grid, range(n_ticks) t(tick)),
samples AS (SELECT source, rec_no, sat_id, $elements, tick, us FROM orbits, ticks),
$states,
$located
