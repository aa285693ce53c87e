WITH stored AS (
    SELECT city_id, dt, temp, coalesce(dt < epoch(DATE '2024-12-25'), false) AS archived
    FROM weather_silver
    UNION ALL
    SELECT city_id, dt, temp, false FROM flat_bronze WHERE city_id IS NOT NULL AND dt IS NOT NULL
),
dated AS (
    SELECT *, strftime(make_timestamp(dt * 1000000), '%Y%m%d') AS date_key_id,
           city_id IS NOT NULL AND date_key_id BETWEEN '20230101' AND '20241231' AS in_facts
    FROM stored
)
SELECT city_id, date_key_id, count(*) FILTER (archived) AS archived_rows,
       count(*) FILTER (NOT archived) AS silver_rows,
       count(DISTINCT dt // 3600) FILTER (in_facts) AS hourly_rows,
       avg(temp) FILTER (in_facts) AS avg_temperature
FROM dated
GROUP BY ALL
