-- Every transaction once for each choice of region, category and period that selects it.
SELECT chosen_region AS region, chosen_category AS category, period, t.category AS sold, customer_id, revenue,
    event_time::DATE AS day, latest
FROM sales_transactions t
    LEFT JOIN stores s USING (store_id),
    (SELECT max(event_time)::DATE AS latest FROM sales_transactions),
    (SELECT NULL::VARCHAR UNION SELECT s.region) regions (chosen_region),
    (SELECT NULL::VARCHAR UNION SELECT t.category) categories (chosen_category),
    (
        SELECT NULL::VARCHAR UNION SELECT strftime(event_time, '%Y-%m')
        UNION SELECT if(latest - event_time::DATE < 7, 'last_7_days', NULL)
    ) periods (period)
