list_min([c.lat FOR c IN corners[1:4]]) AS min_lat, list_max([c.lat FOR c IN corners[1:4]]) AS max_lat,
list_min([c.lon FOR c IN corners[1:4]]) AS min_lon, list_max([c.lon FOR c IN corners[1:4]]) AS max_lon
