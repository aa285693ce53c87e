SELECT city_id, dt, obs_id,
       temp, temp_min, temp_max, pressure, humidity, visibility, wind_speed, wind_deg, wind_gust,
       clouds_all,
       created_on, min(created_on) OVER pair AS first_loaded, count(*) OVER pair AS polls,
       count(DISTINCT [temp, temp_min, temp_max, pressure, humidity, visibility, wind_speed,
                       wind_deg, wind_gust, clouds_all]) OVER pair > 1 AS revised
FROM weather_silver
WHERE city_id IS NOT NULL AND dt IS NOT NULL
WINDOW pair AS (PARTITION BY city_id, dt)
QUALIFY row_number() OVER (pair ORDER BY created_on DESC, obs_id DESC) = 1
