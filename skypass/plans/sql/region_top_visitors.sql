WITH $day_hits
SELECT region_id, (row_number() OVER (PARTITION BY region_id ORDER BY count(*) DESC, source, rec_no))::INT AS place,
    source, rec_no, sat_id, count(*) AS n_hits, min(ts) AS first_ts
FROM hits
GROUP BY region_id, source, rec_no, sat_id
QUALIFY place <= 5
