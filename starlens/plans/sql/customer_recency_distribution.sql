WITH report AS (SELECT * FROM customer_report)
SELECT recency_in_months, count(*)::BIGINT AS customers, CAST(sum(total_sales) AS DECIMAL(18,2)) AS total_sales
FROM report GROUP BY 1 ORDER BY 1
