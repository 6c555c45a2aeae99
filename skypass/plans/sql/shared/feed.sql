-- The element feed without repeats, and each object's versions: all, the current one and the one known at the start.
pairs AS (SELECT DISTINCT *, epoch_us(received_at) AS received_us FROM element_sets),
$decoded,
versions AS (
    SELECT * FROM orbits WHERE object_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY object_id, epoch_us ORDER BY received_us DESC, set_id DESC) = 1
),
current_versions AS (SELECT * FROM versions QUALIFY epoch_us = max(epoch_us) OVER (PARTITION BY object_id)),
known_versions AS (
    SELECT orbits.*, days_later FROM orbits, range(2) t(days_later)
    WHERE object_id IS NOT NULL AND received_us < $start + days_later * $day
    QUALIFY row_number() OVER (
        PARTITION BY object_id, days_later ORDER BY epoch_us DESC, received_us DESC, set_id DESC
    ) = 1
),
known_at_start AS (SELECT * FROM known_versions WHERE days_later = 0)
