WITH pairs AS (
    WITH $records
    SELECT source, line_no, lag(line) OVER file AS above, line AS line1, lead(line) OVER file AS line2
    FROM lines WINDOW file AS (PARTITION BY source ORDER BY line_no)
),
$decoded
SELECT source, line_no, sat_id, epoch, if(above LIKE '0 %', trim(above[3:], ' '), NULL) AS title,
    line_no % 2 = 1 AS recovered
FROM orbits
