SELECT city_id, day AS date, printf('%02d:00:00', hour % 24) AS time, c.city_name, c.country,
       dayname(day) AS day_of_week, temp, temp_min, temp_max, pressure, humidity, visibility,
       wind_speed, wind_deg, wind_gust, clouds_all
FROM hourly JOIN current_cities c USING (city_id)
