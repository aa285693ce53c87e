WITH city_days AS (
    SELECT city_id, make_timestamp(dt * 1000000)::DATE AS day,
           count(DISTINCT dt // 3600) AS hours, avg(temp) AS temp
    FROM refreshed_silver
    WHERE city_id IS NOT NULL AND dt >= epoch(DATE '2023-01-01') AND dt < epoch(DATE '2026-01-01')
    GROUP BY ALL
)
SELECT strftime(day, '%Y%m%d') AS date_key_id, year(day) = 2025 AS added,
       count(city_id) AS daily_rows, coalesce(sum(hours), 0)::BIGINT AS hourly_rows,
       avg(temp) AS avg_temperature
FROM (SELECT DATE '2023-01-01' + n::INT AS day FROM range(1096) AS days(n))
LEFT JOIN city_days USING (day)
GROUP BY day
