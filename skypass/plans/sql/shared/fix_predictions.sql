-- states: each fix's version in force, at the fix's time.
$feed,
$fixes,
samples AS (
    SELECT fix_id, us, set_id, $elements
    FROM fixes ASOF JOIN versions ON fixes.object_id = versions.object_id AND us >= epoch_us
),
$states
