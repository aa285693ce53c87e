SELECT city_id, count(*) AS readings, count(*) FILTER (delay < 0) AS future_rows,
       count(*) FILTER (delay > 3600) AS late_rows,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay,
       list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay,
       max(delay) AS max_delay
FROM (SELECT city_id, floor(epoch(created_on))::BIGINT - dt AS delay FROM weather_silver)
WHERE city_id IS NOT NULL AND delay IS NOT NULL
GROUP BY city_id
