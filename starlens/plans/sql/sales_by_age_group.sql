WITH report AS (SELECT * FROM customer_report)
SELECT age_group, count(*)::BIGINT AS customers, CAST(sum(total_sales) AS DECIMAL(18,2)) AS total_sales,
       sum(total_orders)::BIGINT AS total_orders
FROM report GROUP BY 1 ORDER BY 1
