epoch_us(TIMESTAMP '2024-01-01')
