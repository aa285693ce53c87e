SELECT city_id, date_key_id, obs_id, dt, temp, load_run_id, created_on
FROM readings
QUALIFY created_on = max(created_on) OVER (PARTITION BY city_id, day)
