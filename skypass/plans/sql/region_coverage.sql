WITH $day_hits,
loads AS (
    SELECT region_id, tick, slots.us, count(rec_no) AS n
    FROM (SELECT region_id, tick, us FROM boxes, ticks) slots LEFT JOIN hits USING (region_id, tick)
    GROUP BY ALL
),
idle AS (SELECT *, tick - row_number() OVER (PARTITION BY region_id ORDER BY tick) AS run FROM loads WHERE n = 0),
gaps AS (SELECT region_id, 60 * count(*) AS gap_s FROM idle GROUP BY region_id, run)
SELECT region_id, count(*) FILTER (n > 0) AS n_covered,
    (SELECT count(*) FROM gaps WHERE gaps.region_id = loads.region_id) AS n_gaps,
    (SELECT coalesce(max(gap_s), 0) FROM gaps WHERE gaps.region_id = loads.region_id) AS longest_gap_s,
    max(n) AS peak_load, make_timestamp(first(us ORDER BY n DESC, us) FILTER (n > 0)) AS peak_ts
FROM loads
GROUP BY region_id
