WITH dated AS (
    SELECT product_key, CAST(sales_amount AS DECIMAL(18,2)) AS sales_amount
    FROM fact_sales WHERE order_date IS NOT NULL),
t AS (SELECT CAST(CAST(sum(sales_amount) AS DECIMAL(18,2)) * 100 AS HUGEINT) AS tc FROM dated),
c AS (
    SELECT p.category, CAST(sum(d.sales_amount) AS DECIMAL(18,2)) AS total_sales
    FROM dated d LEFT JOIN dim_products p ON d.product_key = p.product_key
    GROUP BY p.category)
SELECT c.category, c.total_sales,
       CASE WHEN t.tc <> 0 AND c.total_sales IS NOT NULL THEN
         CAST(CAST(sign(CAST(c.total_sales * 100 AS HUGEINT)) * sign(t.tc) * ((2 * abs(CAST(c.total_sales * 100 AS HUGEINT) * 10000) + abs(t.tc)) // (2 * abs(t.tc))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(6,2))
       END AS pct_of_total_sales
FROM c CROSS JOIN t
ORDER BY c.total_sales DESC NULLS LAST, c.category NULLS FIRST
