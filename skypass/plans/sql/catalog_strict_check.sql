WITH $catalog
SELECT source, count(line1) + count(line2) AS n_lines, count(rec_no) AS n_records, count(reject_reason) AS n_rejected,
    count(*) FILTER (reject_reason IS NULL AND NOT checksum_ok) AS n_bad_checksum,
    min(rec_no) FILTER (reject_reason IS NOT NULL) AS first_bad_rec_no,
    arg_min(reject_reason, rec_no) AS first_reason, n_rejected = 0 AS passes
FROM catalog_files LEFT JOIN checked USING (source)
GROUP BY source
