SELECT city_id, date_key_id,
       avg(temp) OVER w AS avg_temperature, avg(wind_speed) OVER w AS avg_wind_speed,
       avg(temp_min) OVER w AS avg_temp_min, avg(temp_max) OVER w AS avg_temp_max,
       avg(pressure) OVER w AS avg_pressure, avg(humidity) OVER w AS avg_humidity,
       avg(visibility) OVER w AS avg_visibility, avg(wind_deg) OVER w AS avg_wind_deg,
       avg(wind_gust) OVER w AS avg_wind_gust, avg(clouds_all) OVER w AS avg_clouds_all,
       created_on AS created_date
FROM text_readings
WINDOW w AS (PARTITION BY city_id, date_key_id)
QUALIFY created_on = max(created_on) OVER (PARTITION BY date_key_id)
