(lat_deg BETWEEN -31.32309 AND 69.74973 AND lon_deg BETWEEN -147.79778 AND 103.58196)
