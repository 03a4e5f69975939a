WITH a AS (
    SELECT year(DATE '{as_of}') - year(birthdate)
           - CASE WHEN birthdate + to_years(year(DATE '{as_of}') - year(birthdate)) > DATE '{as_of}' THEN 1 ELSE 0 END AS age
    FROM dim_customers WHERE birthdate IS NOT NULL),
b AS (
    SELECT CASE WHEN age < 20 THEN 'Under 20' WHEN age < 30 THEN '20-29' WHEN age < 40 THEN '30-39'
                WHEN age < 50 THEN '40-49' WHEN age < 60 THEN '50-59' ELSE '60+' END AS age_group
    FROM a)
SELECT age_group, count(*)::BIGINT AS customer_count FROM b GROUP BY age_group
ORDER BY customer_count DESC, age_group NULLS FIRST
