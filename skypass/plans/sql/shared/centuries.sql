((us - epoch_us(TIMESTAMP '2000-01-01 12:00:00')) / $day / 36525)
