WITH city_days AS (
    SELECT city_id, c.country, year(day)::INT AS year, quarter(day)::INT AS quarter,
           month(day)::INT AS month, avg(temp) AS temp
    FROM readings JOIN current_cities c USING (city_id)
    GROUP BY city_id, c.country, day
)
SELECT ['month', 'quarter', 'year', 'country', 'total']
           [bit_count(grouping(country, year, quarter, month)) + 1] AS level,
       country, year, quarter, month, count(*) AS city_days, count(DISTINCT city_id) AS city_count,
       avg(temp) AS avg_temperature, min(temp) AS coldest_day, max(temp) AS warmest_day
FROM city_days
GROUP BY ROLLUP (country, year, quarter, month)
HAVING count(*) > 0
