SELECT city_id, day AS date, c.city_name, c.country, dayname(day) AS day_of_week,
       isodow(day) >= 6 AS is_weekend, count(*) AS readings, avg(temp) AS avg_temperature,
       avg(humidity) AS avg_humidity, avg(wind_speed) AS avg_wind_speed
FROM readings JOIN current_cities c USING (city_id)
GROUP BY ALL
