(lat_deg BETWEEN min_lat AND max_lat AND lon_deg BETWEEN min_lon AND max_lon)
