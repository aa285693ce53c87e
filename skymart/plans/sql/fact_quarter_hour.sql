SELECT city_id, date_key_id, (dt % 86400 // 900 + 1)::INT AS time_id,
       strftime(make_timestamp((dt - dt % 900) * 1000000), '%H:%M:%S') AS time,
       count(*) OVER slot AS readings, obs_id, temp
FROM readings
WINDOW slot AS (PARTITION BY city_id, dt // 900)
QUALIFY row_number() OVER (slot ORDER BY created_on DESC, dt DESC, obs_id DESC) = 1
