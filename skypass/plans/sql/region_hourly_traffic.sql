WITH $day_hits,
visits AS (SELECT region_id, source, rec_no, tick // 60 AS visit_hour, count(*) AS n FROM hits GROUP BY ALL)
SELECT boxes.region_id, make_timestamp($start + hour_no * 3600000000) AS hour_ts,
    coalesce(sum(n) FILTER (visit_hour = hour_no), 0)::BIGINT AS n_hits,
    count(*) FILTER (visit_hour = hour_no) AS n_records,
    count(DISTINCT (source, rec_no)) FILTER (n > 0) AS n_seen
FROM boxes CROSS JOIN range(24) t(hour_no)
LEFT JOIN visits ON visits.region_id = boxes.region_id AND visit_hour <= hour_no
GROUP BY 1, 2
