SELECT city_id, hour(stated)::INT AS time_id, date_key_id, obs_id,
       stated AT TIME ZONE 'UTC' AS observed_at,
       temp, temp_min, temp_max, pressure, humidity, visibility, wind_speed, wind_deg, wind_gust,
       clouds_all,
       load_run_id AS source_run_id
FROM text_readings
WHERE time_id > 0
QUALIFY row_number() OVER (
    PARTITION BY city_id, time_id ORDER BY created_on DESC, date_text DESC, obs_id DESC
) = 1
