WITH chosen AS MATERIALIZED ({{chosen_transactions}}), choices AS (
    SELECT region, category, period, least(latest, last_day(TRY_CAST(period || '-01' AS DATE))) AS as_of_date,
        round(sum(revenue), 2) AS revenue_total
    FROM chosen
    GROUP BY ALL
), measured AS (
    SELECT c.*,
        round(sum(if(day BETWEEN date_trunc('month', as_of_date) AND as_of_date, revenue, 0)), 2) AS revenue_mtd,
        round(sum(if(day BETWEEN date_trunc('year', as_of_date) AND as_of_date, revenue, 0)), 2) AS revenue_ytd,
        round(sum(if(date_diff('month', day, as_of_date) = 1 AND day(day) <= day(as_of_date), revenue, 0)), 2)
            AS revenue_prior_month,
        round(sum(if(as_of_date - day BETWEEN 0 AND 6, revenue, 0)), 2) AS rolling_7d,
        round(sum(if(as_of_date - day BETWEEN 0 AND 29, revenue, 0)), 2) AS rolling_30d
    FROM choices c JOIN chosen t
        ON t.period IS NULL AND t.region IS NOT DISTINCT FROM c.region AND t.category IS NOT DISTINCT FROM c.category
    GROUP BY ALL
), leaders AS (
    SELECT region, category, period, customer_id, round(sum(revenue), 2) AS spent
    FROM chosen
    WHERE customer_id IS NOT NULL
    GROUP BY region, category, period, customer_id
    QUALIFY rank() OVER (PARTITION BY region, category, period ORDER BY spent DESC) <= 5
)
SELECT m.*, (revenue_mtd - revenue_prior_month) / nullif(revenue_prior_month, 0) AS mom_growth,
    string_agg(customer_id, ', ' ORDER BY spent DESC, customer_id) AS top_customer_ids,
    round(coalesce(sum(spent), 0), 2) AS top_customer_revenue
FROM measured m LEFT JOIN leaders l
    ON (l.region, l.category, l.period) IS NOT DISTINCT FROM (m.region, m.category, m.period)
GROUP BY ALL
