WITH d AS (
    SELECT product_key, year(order_date) = 2024 AS early, CAST(CAST(sales_amount AS DECIMAL(18,2)) * 100 AS HUGEINT) AS sales,
           CAST(quantity AS HUGEINT) * 100 AS units
    FROM fact_sales WHERE year(order_date) IN (2024, 2025)),
g AS (
    SELECT product_key, coalesce(sum(sales) FILTER (early), 0) AS sb, coalesce(sum(sales) FILTER (NOT early), 0) AS sa,
           coalesce(sum(units) FILTER (early), 0) AS ub, coalesce(sum(units) FILTER (NOT early), 0) AS ua,
           count(*) FILTER (early) AS lb, count(*) FILTER (NOT early) AS la
    FROM d GROUP BY 1),
e AS (
    SELECT *, sa - sb AS change, CASE WHEN lb = 0 OR la = 0 OR ub = 0 THEN 0 ELSE
           sign((ua - ub) * sb) * sign(ub) * ((2 * abs((ua - ub) * sb) + abs(ub)) // (2 * abs(ub))) END AS volume
    FROM g),
p AS (
    SELECT * FROM dim_products WHERE product_key IS NOT NULL QUALIFY row_number() OVER (
        PARTITION BY product_key ORDER BY start_date DESC NULLS LAST, cost DESC NULLS LAST, product_key NULLS FIRST, product_id NULLS FIRST, product_number NULLS FIRST, product_name NULLS FIRST, category_id NULLS FIRST, category NULLS FIRST, subcategory NULLS FIRST, maintenance NULLS FIRST, cost NULLS FIRST, product_line NULLS FIRST, start_date NULLS FIRST) = 1)
SELECT e.product_key, product_name, category, CAST(CAST(sb AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS sales_before, CAST(CAST(sa AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS sales_after, CAST(CAST(ub AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS units_before, CAST(CAST(ua AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS units_after, CAST(CAST(change AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS change, CAST(CAST(CASE WHEN lb = 0 THEN change ELSE 0 END AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS new_effect, CAST(CAST(CASE WHEN la = 0 THEN change ELSE 0 END AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS lost_effect, CAST(CAST(volume AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS volume_effect, CAST(CAST(CASE WHEN lb = 0 OR la = 0 THEN 0 ELSE change - volume END AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS price_effect
FROM e LEFT JOIN p ON e.product_key = p.product_key
