WITH $requests,
ticks AS (SELECT request_id, tick, start_us + tick * step_us AS us FROM requests, range(n_ticks) t(tick))
SELECT request_id, tick, make_timestamp(us) AS ts, floor(us / $day) + 2440587.5 AS jd, fmod(us, $day) / $day AS fr
FROM ticks
