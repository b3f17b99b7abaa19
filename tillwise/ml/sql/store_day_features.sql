SELECT day_id, store_id, sale_date, isodow(sale_date)::INT - 1 AS day_of_week,
    (isodow(sale_date) >= 6)::INT AS is_weekend, year(sale_date)::INT AS sale_year,
    month(sale_date)::INT AS sale_month, day(sale_date)::INT AS sale_day, week(sale_date)::INT AS week_of_year,
    coalesce(promo, 0) AS promo, coalesce(promo2, 0) AS promo2,
    if(list_contains(string_split(promo_interval, ','), strftime(sale_date, '%b')), 1, 0) AS is_promo_month,
    coalesce(competition_distance, 100000) AS competition_distance,
    greatest(0, 12 * (sale_year - coalesce(competition_since_year, sale_year))
        + sale_month - coalesce(competition_since_month, 1)) AS competition_open_months,
    dense_rank() OVER (ORDER BY coalesce(school_holiday, '0'))::INT - 1 AS school_holiday_code,
    dense_rank() OVER (ORDER BY coalesce(store_type, '0'))::INT - 1 AS store_type_code,
    dense_rank() OVER (ORDER BY coalesce(assortment, '0'))::INT - 1 AS assortment_code,
    lag(daily_sales, 1, 0) OVER history AS sales_lag_1, lag(daily_sales, 3, 0) OVER history AS sales_lag_3,
    lag(daily_sales, 7, 0) OVER history AS sales_lag_7, daily_sales
FROM (SELECT DISTINCT * FROM store_days WHERE is_open = 1 AND daily_sales > 0) LEFT JOIN stores USING (store_id)
WINDOW history AS (PARTITION BY store_id ORDER BY sale_date, day_id)
