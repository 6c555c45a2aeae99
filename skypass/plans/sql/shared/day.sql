86400000000
