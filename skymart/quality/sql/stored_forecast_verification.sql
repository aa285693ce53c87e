WITH newest AS (
    SELECT * FROM stored_hours
    QUALIFY row_number() OVER (
        PARTITION BY city_id, date_key_id, time_id, is_forecast
        ORDER BY created_on DESC, obs_id DESC
    ) = 1
)
SELECT city_id, date_key_id, time_id, f.created_on AS issued_at, f.temp AS forecast_temp,
       a.obs_id IS NOT NULL AS matched, a.temp AS actual_temp, f.temp - a.temp AS temp_error
FROM (SELECT * FROM newest WHERE is_forecast) f
LEFT JOIN (SELECT * FROM newest WHERE NOT is_forecast) a USING (city_id, date_key_id, time_id)
