SELECT city_id, date_key_id, count(*) AS readings, avg(temp) AS avg_temperature,
       max(temp) AS high_temp
FROM (SELECT *, (day + INTERVAL 30 HOURS) AT TIME ZONE 'UTC' AS closes_at FROM readings)
WHERE created_on < closes_at AND closes_at <= (SELECT max(created_on) FROM weather_silver)
GROUP BY ALL
