CASE WHEN corners IS NULL OR len(corners) < 4 THEN 'too_few_corners'
    WHEN len([c FOR c IN corners[1:4] IF isfinite(c.lat) AND isfinite(c.lon)]) < 4 THEN 'bad_corner'
    ELSE 'ok' END
