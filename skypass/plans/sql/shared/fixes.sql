-- measurements: the sound fixes once each, with TEME position (mx, my, mz) and subpoint. fixes: those of an object.
measurements AS MATERIALIZED (
    WITH sound AS MATERIALIZED (
        SELECT DISTINCT fix_id, object_id, epoch_us(ts) AS us, epoch_us(received_at) AS arrived_us,
            lower(trim(frame, ' ')) AS frame, x_km, y_km, z_km
        FROM position_fixes
        WHERE ts IS NOT NULL AND lower(trim(frame, ' ')) IN ('teme', 'ecef')
            AND sqrt(x_km ^ 2 + y_km ^ 2 + z_km ^ 2) BETWEEN 6000 AND 500000
    ),
    turned AS (
        SELECT *, if(frame = 'teme', $sidereal, 0) AS _to, if(frame = 'ecef', $sidereal, 0) AS _back,
            x_km * cos(_to) + y_km * sin(_to) AS xe, y_km * cos(_to) - x_km * sin(_to) AS ye,
            x_km * cos(_back) - y_km * sin(_back) AS mx, y_km * cos(_back) + x_km * sin(_back) AS my, z_km AS mz
        FROM sound
    ),
    $subpoints
    SELECT * EXCLUDE (x_km, y_km, z_km, xe, ye) FROM located
),
fixes AS (SELECT * FROM measurements WHERE object_id IS NOT NULL),
timely_fixes AS (SELECT * FROM fixes WHERE arrived_us - us BETWEEN 0 AND 3600000000)
