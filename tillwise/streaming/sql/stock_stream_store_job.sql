SELECT {{time_of_text}} AS stock_time, symbol AS stock_symbol, sector, price AS stock_price, volume
FROM (SELECT *, event_ts AS text FROM stock_events)
WHERE stock_time IS NOT NULL AND price IS NOT NULL
