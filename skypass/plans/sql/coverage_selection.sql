WITH RECURSIVE $day_hits,
covers AS MATERIALIZED (
    SELECT source, rec_no, sat_id, list(DISTINCT region_id || '/' || tick // 60) AS slots FROM hits GROUP BY ALL
),
picks(pick_no, source, rec_no, sat_id, n_new, covered) AS (
    SELECT 0, NULL::VARCHAR, NULL::BIGINT, NULL::INT, 0::BIGINT, []::VARCHAR[]
    UNION ALL (
        SELECT pick_no + 1, covers.source, covers.rec_no, covers.sat_id,
            len(list_distinct(covered || slots)) - len(covered) AS gain, list_distinct(covered || slots)
        FROM picks, covers
        WHERE pick_no < 10 AND gain > 0
        ORDER BY gain DESC, covers.source, covers.rec_no
        LIMIT 1
    )
)
SELECT pick_no, source, rec_no, sat_id, n_new, len(covered) AS n_covered FROM picks WHERE pick_no > 0
