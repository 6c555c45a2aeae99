EXISTS (SELECT 1 FROM boxes WHERE $in_box)
