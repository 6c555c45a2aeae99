WITH $feed,
signed AS (
    SELECT sat_id, [
        l || list_sum([strpos('123456789', c) + strpos('-', c) FOR c IN string_split(l, '')]) % 10
        FOR l IN [line1[1:68], line2[1:68]]
    ] AS text
    FROM current_versions
)
SELECT sat_id, text[1] AS line1, text[2] AS line2 FROM signed
