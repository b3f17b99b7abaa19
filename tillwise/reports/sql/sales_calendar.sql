WITH days AS (
    SELECT unnest(generate_series(min(event_time)::DATE, max(event_time)::DATE, INTERVAL 1 DAY))::DATE AS d
    FROM sales_transactions
)
SELECT d AS calendar_date, year(d)::INT AS calendar_year, month(d)::INT AS calendar_month, monthname(d) AS month_name,
    strftime(d, '%Y-%m') AS year_month, 'Q' || quarter(d) AS quarter_name, dayname(d) AS weekday_name,
    isodow(d)::INT AS weekday_num, isodow(d) >= 6 AS is_weekend
FROM days
