WITH dated AS (
    SELECT customer_key, CAST(sales_amount AS DECIMAL(18,2)) AS sales_amount
    FROM fact_sales WHERE order_date IS NOT NULL),
g AS (
    SELECT customer_key, CAST(sum(sales_amount) AS DECIMAL(18,2)) AS total_sales
    FROM dated GROUP BY customer_key),
r AS (
    SELECT customer_key, total_sales,
           row_number() OVER w AS revenue_rank,
           CAST(sum(coalesce(total_sales, 0)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) * 100 AS HUGEINT) AS run_c,
           CAST(sum(total_sales) OVER () * 100 AS HUGEINT) AS tc
    FROM g
    WINDOW w AS (ORDER BY total_sales DESC NULLS LAST, customer_key NULLS FIRST))
SELECT revenue_rank::BIGINT AS revenue_rank, customer_key, total_sales,
       CASE WHEN tc <> 0 AND total_sales IS NOT NULL THEN
         CAST(CAST(sign(CAST(total_sales * 100 AS HUGEINT)) * sign(tc) * ((2 * abs(CAST(total_sales * 100 AS HUGEINT) * 10000) + abs(tc)) // (2 * abs(tc))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(6,2))
       END AS pct_of_total,
       CASE WHEN tc <> 0 THEN
         CAST(CAST(sign(run_c) * sign(tc) * ((2 * abs(run_c * 10000) + abs(tc)) // (2 * abs(tc))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(6,2))
       END AS cumulative_pct_of_total
FROM r ORDER BY revenue_rank
