-- lines and pairs: the numbered lines and the records of catalog_files.
raw_lines AS (
    SELECT source, generate_subscripts(parts, 1) - 1 AS line_no, unnest(parts) AS line
    FROM (SELECT source, regexp_split_to_array(content, '\r?\n') AS parts FROM catalog_files)
),
lines AS (
    SELECT * FROM raw_lines
    QUALIFY line_no <= max(line_no) FILTER (trim(line, ' ') != '') OVER (PARTITION BY source)
),
pairs AS (
    SELECT a.source, a.line_no // 2 AS rec_no, a.line AS line1, b.line AS line2
    FROM lines a LEFT JOIN lines b ON a.source = b.source AND b.line_no = a.line_no + 1
    WHERE a.line_no % 2 = 0
)
