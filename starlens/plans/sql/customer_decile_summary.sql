WITH report AS (SELECT * FROM customer_report)
SELECT sales_decile, count(*)::BIGINT AS customers, CAST(sum(total_sales) AS DECIMAL(18,2)) AS total_sales,
       min(total_sales) AS min_sales, max(total_sales) AS max_sales
FROM report GROUP BY 1 ORDER BY 1
