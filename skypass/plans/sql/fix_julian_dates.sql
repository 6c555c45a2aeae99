SELECT fix_id, make_timestamp(us) AS ts, floor(us / $day) + 2440587.5 AS jd, fmod(us, $day) / $day AS fr
FROM (SELECT fix_id, epoch_us(ts) AS us FROM position_fixes)
