SELECT city_id, date_key_id,
       avg(temp) AS avg_temperature, avg(wind_speed) AS avg_wind_speed,
       avg(temp_min) AS avg_temp_min, avg(temp_max) AS avg_temp_max, avg(pressure) AS avg_pressure,
       avg(humidity) AS avg_humidity, avg(visibility) AS avg_visibility,
       avg(wind_deg) AS avg_wind_deg, avg(wind_gust) AS avg_wind_gust,
       avg(clouds_all) AS avg_clouds_all,
       max(created_on) AS created_date
FROM readings
GROUP BY ALL
