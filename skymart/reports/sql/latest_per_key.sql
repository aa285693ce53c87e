SELECT city_id, obs_id, to_timestamp(dt) AS observed_at,
       temp, temp_min, temp_max, pressure, humidity, visibility, wind_speed, wind_deg, wind_gust,
       clouds_all
FROM weather_silver
WHERE city_id IS NOT NULL AND observed_at <= created_on
QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY dt DESC, created_on DESC, obs_id DESC) = 1
