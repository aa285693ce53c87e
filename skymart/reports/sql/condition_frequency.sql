WITH reported AS (
    SELECT city_id, date_key_id, temp, count(*) OVER (PARTITION BY city_id, day) AS day_total,
           list_distinct([entry.main FOR entry IN result.weather]) AS conditions
    FROM (SELECT DISTINCT * FROM all_readings WHERE pending)
    JOIN (SELECT DISTINCT obs_id, result FROM weather_bronze) USING (obs_id)
)
SELECT city_id, date_key_id, condition, count(*) AS readings, count(*) / day_total AS share,
       avg(temp) AS avg_temp
FROM (SELECT *, unnest(conditions) AS condition FROM reported)
GROUP BY city_id, date_key_id, condition, day_total
