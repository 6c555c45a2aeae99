WITH $day_hits,
measures AS (
    SELECT source, rec_no, sat_id, count(DISTINCT tick)::DOUBLE AS n
    FROM orbits LEFT JOIN hits USING (source, rec_no, sat_id)
    GROUP BY ALL
)
SELECT count(*) AS n_records, sum(n) AS total, min(n) AS min_value, max(n) AS max_value, avg(n) AS mean_value,
    first(source ORDER BY n, source, rec_no) AS min_source,
    first(rec_no ORDER BY n, source, rec_no) AS min_rec_no,
    first(sat_id ORDER BY n, source, rec_no) AS min_sat_id,
    first(source ORDER BY n DESC, source, rec_no) AS max_source,
    first(rec_no ORDER BY n DESC, source, rec_no) AS max_rec_no,
    first(sat_id ORDER BY n DESC, source, rec_no) AS max_sat_id
FROM measures
