SELECT obs_id, dt, to_timestamp(dt) AS observed_at, city_id, city_name, timezone, country, lat, lon,
       temp, temp_min, temp_max, pressure, humidity, visibility, wind_speed, wind_deg, wind_gust,
       clouds_all,
       'silver-1' AS load_run_id, TIMESTAMPTZ '2025-01-02 00:00:00+00' AS created_on,
       'six o''clock job' AS created_by
FROM flat_bronze
WHERE city_id IS NOT NULL AND dt IS NOT NULL
