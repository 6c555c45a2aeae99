-- located: the rows of states that have a position, with its Earth-fixed form and its subpoint.
turned AS (
    SELECT *, x_km * cos(_theta) + y_km * sin(_theta) AS xe, y_km * cos(_theta) - x_km * sin(_theta) AS ye
    FROM (SELECT *, $sidereal AS _theta FROM states WHERE error = 0)
),
$subpoints
