-- The signal for a row with avg_temperature, total_revenue and avg_stock_price.
CASE WHEN round(avg_temperature, 6) >= 32 AND round(total_revenue, 6) > 5000 THEN 'hot_weather_high_revenue'
    WHEN round(avg_temperature, 6) <= 18 AND round(total_revenue, 6) < 3000 THEN 'cold_weather_low_revenue'
    WHEN round(avg_stock_price, 6) > 250 THEN 'stock_bullish_sales_watch' ELSE 'normal' END
