WITH dated AS (
    SELECT product_key, CAST(sales_amount AS DECIMAL(18,2)) AS sales_amount
    FROM fact_sales WHERE order_date IS NOT NULL),
g AS (
    SELECT p.product_key, p.product_name, CAST(sum(d.sales_amount) AS DECIMAL(18,2)) AS total_sales
    FROM dated d LEFT JOIN dim_products p ON d.product_key = p.product_key
    GROUP BY p.product_key, p.product_name),
r AS (
    SELECT row_number() OVER w AS revenue_rank,
           sum(coalesce(total_sales, 0)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run,
           sum(total_sales) OVER () AS t
    FROM g
    WINDOW w AS (ORDER BY total_sales DESC NULLS LAST, product_key NULLS FIRST, product_name NULLS FIRST)),
h AS (
    SELECT min(CASE WHEN t <> 0 AND run * 100 >= {share_pct} * t THEN revenue_rank END)::BIGINT AS head_products,
           count(*)::BIGINT AS sold_products
    FROM r)
SELECT CAST({share_pct} AS DECIMAL(6,2)) AS share_pct, head_products, sold_products,
       CASE WHEN sold_products > 0 AND head_products IS NOT NULL THEN
         CAST(CAST((2 * head_products * 10000 + sold_products) // (2 * sold_products) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(6,2)) END AS head_pct_of_products
FROM h
