SELECT city_id, strftime(make_timestamp(dt * 1000000), '%Y%m%d') AS date_key_id,
       count(*) AS readings, count(*) FILTER (appended) AS new_readings,
       count(DISTINCT dt // 3600) AS hourly_rows, avg(temp) AS avg_temperature,
       avg(pressure) AS avg_pressure, avg(wind_speed) AS avg_wind_speed
FROM refreshed_silver
WHERE city_id IS NOT NULL AND dt >= epoch(DATE '2023-01-01') AND dt < epoch(DATE '2025-01-01')
GROUP BY ALL
