WITH d AS (
    SELECT DISTINCT customer_key, order_date FROM fact_sales
    WHERE order_date IS NOT NULL AND customer_key IS NOT NULL),
g AS (
    SELECT customer_key, order_date,
           order_date - lag(order_date) OVER (PARTITION BY customer_key ORDER BY order_date) AS gap
    FROM d)
SELECT customer_key, count(*)::BIGINT AS order_days, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date,
       CASE WHEN count(*) > 1 THEN (max(order_date) - min(order_date)) / (count(*) - 1) END::DOUBLE AS avg_gap_days,
       max(gap)::INTEGER AS max_gap_days
FROM g GROUP BY customer_key ORDER BY customer_key
