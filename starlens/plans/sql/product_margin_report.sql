WITH dated AS (
    SELECT product_key, last_day(order_date) AS month_end,
           CAST(sales_amount AS DECIMAL(18,2)) AS sales_amount,
           CAST(quantity AS DECIMAL(18,2)) AS quantity
    FROM fact_sales WHERE order_date IS NOT NULL),
k AS (
    SELECT product_key, month_end,
           CAST(sum(sales_amount) AS DECIMAL(18,2)) AS total_sales,
           CAST(sum(quantity) AS DECIMAL(18,2)) AS total_quantity
    FROM dated GROUP BY 1, 2),
j AS (
    SELECT k.month_end, k.product_key, p.product_name, p.category, p.cost,
           k.total_quantity, k.total_sales,
           CAST(p.cost * k.total_quantity AS DECIMAL(18,2)) AS total_cost
    FROM k LEFT JOIN dim_products p ON k.product_key = p.product_key),
m AS (
    SELECT *, CAST(total_sales - total_cost AS DECIMAL(18,2)) AS gross_margin,
           CAST(total_sales * 100 AS HUGEINT) AS sc
    FROM j)
SELECT month_end, product_key, product_name, category, cost, total_quantity, total_sales,
       total_cost, gross_margin,
       CASE WHEN sc <> 0 AND gross_margin IS NOT NULL THEN
         CAST(CAST(sign(CAST(gross_margin * 100 AS HUGEINT)) * sign(sc) * ((2 * abs(CAST(gross_margin * 100 AS HUGEINT) * 10000) + abs(sc)) // (2 * abs(sc))) AS DECIMAL(24,0)) * 0.01 AS DECIMAL(24,2))
       END AS margin_pct
FROM m
ORDER BY month_end, product_key NULLS FIRST, product_name NULLS FIRST, category NULLS FIRST, cost NULLS FIRST
