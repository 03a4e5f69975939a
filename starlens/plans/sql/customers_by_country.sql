SELECT country, count(*)::BIGINT AS customer_count
FROM dim_customers GROUP BY country
ORDER BY customer_count DESC, country NULLS FIRST
