SELECT txn_id,
    coalesce(CASE
        WHEN hour(event_time) BETWEEN 6 AND 9
        THEN MAP {'Bakery': 1.45, 'Beverage': 1.2, 'Dairy': 1.12, 'Electronics': 0.78, 'Toys': 0.82}[category]
        WHEN hour(event_time) BETWEEN 10 AND 13
        THEN MAP {'Beverage': 1.35, 'Bakery': 1.18, 'Snacks': 1.2, 'Stationery': 1.1, 'Home': 0.92}[category]
        WHEN hour(event_time) BETWEEN 14 AND 16 THEN 1
        WHEN hour(event_time) BETWEEN 17 AND 20
        THEN MAP {'Snacks': 1.32, 'Beverage': 1.25, 'Accessories': 1.18, 'Home': 1.1, 'Electronics': 1.08,
            'Bakery': 0.86}[category]
        ELSE coalesce(MAP {'Snacks': 1.2, 'Beverage': 1.1, 'Electronics': 0.82, 'Home': 0.88,
            'Stationery': 0.8}[category], 0.95)
    END, 1)::DOUBLE AS hour_factor,
    if(isodow(event_time) < 6, 1, coalesce(MAP {'Sports': 1.28, 'Toys': 1.26, 'Accessories': 1.2,
        'Electronics': 1.15, 'Beverage': 1.08, 'Stationery': 0.84}[category], 1.05))::DOUBLE AS weekend_factor,
    (if(temperature >= 32 AND category IN ('Beverage', 'Dairy'), 1.2, 1)
        * if(temperature <= 22 AND category IN ('Bakery', 'Beverage', 'Home'), 1.1, 1)
        * if(lower(weather) = 'rainy' AND category IN ('Home', 'Snacks', 'Beverage'), 1.15, 1)
        * if(lower(weather) = 'rainy' AND category IN ('Sports', 'Accessories'), 0.85, 1))::DOUBLE AS weather_factor,
    hour_factor * weekend_factor * weather_factor AS demand_factor
FROM sales_transactions
