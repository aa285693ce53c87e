SELECT city_id, date_key_id, time_id, obs_id, observed_at,
       temp, temp_min, temp_max, pressure, humidity, visibility, wind_speed, wind_deg, wind_gust,
       clouds_all,
       load_run_id AS source_run_id
FROM hourly
