WITH sales AS (
    SELECT *, hour(event_time) AS h, isodow(event_time) >= 6 AS weekend FROM sales_transactions
), offers (txn_id, name, discount, boost) AS (
    SELECT txn_id, 'lunch_combo', 0.12, 1.30 FROM sales
    WHERE NOT weekend AND h BETWEEN 11 AND 13 AND category IN ('Beverage', 'Bakery', 'Dairy')
    UNION ALL SELECT txn_id, 'evening_impulse', 0.08, 1.20 FROM sales
    WHERE h BETWEEN 18 AND 21 AND category IN ('Snacks', 'Beverage', 'Toys', 'Accessories')
    UNION ALL SELECT txn_id, 'weekend_lifestyle', 0.10, 1.16 FROM sales
    WHERE weekend AND category IN ('Electronics', 'Sports', 'Accessories', 'Home')
    UNION ALL SELECT txn_id, 'payday_campaign', 0.15, 1.28 FROM sales
    WHERE day(event_time) >= 25 AND category IN ('Electronics', 'Clothing', 'Home')
    UNION ALL SELECT txn_id, 'holiday_special', 0.18, 1.35 FROM sales
    WHERE holiday = 1
    UNION ALL SELECT txn_id, 'rainy_day_offer', 0.07, 1.14 FROM sales
    WHERE lower(weather) = 'rainy' AND category IN ('Beverage', 'Snacks', 'Home')
    UNION ALL SELECT txn_id, 'store_s01_prime', 0.09, 1.12 FROM sales
    WHERE store_id = 'S01' AND h BETWEEN 17 AND 20 AND category = 'Electronics'
)
SELECT txn_id, coalesce(string_agg(name, '+' ORDER BY name), 'none') AS promotion,
    least(coalesce(max(offers.discount), 0), 0.30)::DOUBLE AS promo_discount,
    least(coalesce(max(boost), 1), 1.50)::DOUBLE AS qty_boost
FROM sales LEFT JOIN offers USING (txn_id)
GROUP BY txn_id
