-- checked: pairs with their verdict. orbits: the accepted pairs with their fields.
checked AS MATERIALIZED (
    SELECT *,
        CASE
            WHEN line1 IS NULL OR line2 IS NULL THEN 'missing_line'
            WHEN length(rtrim(line1, ' ')) < 68 OR length(rtrim(line2, ' ')) < 68 THEN 'too_short'
            WHEN line1[1:2] != '1 ' OR line2[1:2] != '2 ' THEN 'bad_line_number'
            WHEN concat(line1[9], line1[33], line1[44], line1[53], line1[62], line1[64]) != '      '
                OR concat(line2[8], line2[17], line2[26], line2[34], line2[43], line2[52]) != '      '
                OR concat(line1[24], line1[35], line2[12], line2[21], line2[38], line2[47]) != '......'
                THEN 'bad_layout'
            WHEN line1[3:7] != line2[3:7] THEN 'id_mismatch'
            WHEN NOT (
                regexp_full_match(line1[3:7], ' *\d+|[A-HJ-NP-Z]\d{4}')
                AND regexp_full_match(line1[19:32], '\d\d *\d+\.\d{8}')
                AND regexp_full_match(line1[34:43], '[ +-]\.\d{8}')
                AND regexp_full_match(line1[45:52], '[ +-]\d{5}[+-]\d')
                AND regexp_full_match(line1[54:61], '[ +-]\d{5}[+-]\d')
                AND regexp_full_match(line1[63], '\d')
                AND regexp_full_match(line1[65:68], ' *\d+')
                AND regexp_full_match(line2[9:16], ' *\d+\.\d+')
                AND regexp_full_match(line2[18:25], ' *\d+\.\d+')
                AND regexp_full_match(line2[27:33], '\d{7}')
                AND regexp_full_match(line2[35:42], ' *\d+\.\d+')
                AND regexp_full_match(line2[44:51], ' *\d+\.\d+')
                AND regexp_full_match(line2[53:63], ' *\d+\.\d+')
                AND regexp_full_match(line2[64:68], ' *\d+')
            ) THEN 'bad_number'
        END AS reject_reason,
        list_bool_and([
            (list_sum([strpos('123456789', c) + strpos('-', c) FOR c IN string_split(l[1:68], '')]) % 10)::VARCHAR
                = l[69]
            FOR l IN [line1, line2]
        ]) AS checksum_ok
    FROM pairs
),
accepted AS MATERIALIZED (SELECT * EXCLUDE (reject_reason) FROM checked WHERE reject_reason IS NULL),
orbits AS MATERIALIZED (
    SELECT *,
        (CASE WHEN line1[3] BETWEEN 'A' AND 'Z'
            THEN (strpos('ABCDEFGHJKLMNPQRSTUVWXYZ', line1[3]) + 9) * 10000 + line1[4:7]::INT
            ELSE line1[3:7]::INT END)::INT AS sat_id,
        line1[8] AS classification,
        trim(line1[10:17], ' ') AS intl_designator,
        epoch_us(make_date(line1[19:20]::INT + if(line1[19:20]::INT < 57, 2000, 1900), 1, 1))
            + (line1[21:23]::BIGINT - 1) * $day + line1[25:32]::BIGINT * 864 AS epoch_us,
        make_timestamp(epoch_us) AS epoch,
        (trim(line1[34]) || '0' || line1[35:43])::DOUBLE AS ndot,
        line1[45:50]::DOUBLE * pow(10, line1[51:52]::INT - 5) AS nddot,
        line1[54:59]::DOUBLE * pow(10, line1[60:61]::INT - 5) AS bstar,
        line1[63]::INT AS ephemeris_type,
        line1[65:68]::INT AS element_set_no,
        line2[9:16]::DOUBLE AS inclination_deg,
        line2[18:25]::DOUBLE AS raan_deg,
        ('0.' || line2[27:33])::DOUBLE AS eccentricity,
        line2[35:42]::DOUBLE AS arg_perigee_deg,
        line2[44:51]::DOUBLE AS mean_anomaly_deg,
        line2[53:63]::DOUBLE AS mean_motion_rev_day,
        line2[64:68]::INT AS rev_no,
        cbrt(398600.8 / (nullif(mean_motion_rev_day, 0) * 2 * pi() / 86400) ^ 2) AS axis_km
    FROM accepted
)
