WITH RECURSIVE $feed,
samples AS (SELECT *, $start AS us FROM known_at_start),
$states,
planes AS (
    SELECT object_id, axis_km,
        [y_km * vz_kms - z_km * vy_kms, z_km * vx_kms - x_km * vz_kms, x_km * vy_kms - y_km * vx_kms] AS normal
    FROM states WHERE error = 0
),
links AS MATERIALIZED (
    SELECT a.object_id AS here, b.object_id AS there
    FROM planes a JOIN planes b ON abs(a.axis_km - b.axis_km) <= 10
    WHERE list_cosine_similarity(a.normal, b.normal) >= cos(radians(0.5))
),
reach(object_id, member) AS (
    SELECT object_id, object_id FROM planes
    UNION
    SELECT object_id, there FROM reach JOIN links ON member = here
)
SELECT object_id, min(member) AS family_id, count(*) AS family_size FROM reach GROUP BY object_id
