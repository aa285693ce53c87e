SELECT city_id, date_key_id, time_id, obs_id, observed_at,
       temp, temp_min, temp_max, pressure, humidity, visibility, wind_speed, wind_deg, wind_gust,
       clouds_all,
       CASE WHEN bool_and(pending) OVER slot THEN 'inserted'
            WHEN pending THEN 'updated'
            ELSE 'kept' END AS action
FROM all_readings
WINDOW slot AS (PARTITION BY city_id, hour)
QUALIFY row_number() OVER (slot ORDER BY created_on DESC, dt DESC, obs_id DESC, pending) = 1
