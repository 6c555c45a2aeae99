WITH $feed,
issues AS (SELECT object_id, epoch, count(*) AS n_issues FROM orbits GROUP BY ALL)
SELECT object_id, epoch AS valid_from, lead(epoch) OVER history AS valid_to,
    (row_number() OVER history)::INT AS version_no, set_id, n_issues
FROM versions JOIN issues USING (object_id, epoch)
WINDOW history AS (PARTITION BY object_id ORDER BY epoch)
