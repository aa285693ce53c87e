WITH kept AS (
    SELECT obs_id, city_id, strftime(stated, '%Y%m%d') AS date_key_id, time_id,
           stated AT TIME ZONE 'UTC' AS observed_at, temp, avg(temp_min) OVER w AS temp_min,
           avg(temp_max) OVER w AS temp_max, trunc(avg(pressure) OVER w)::INT AS pressure,
           trunc(avg(humidity) OVER w)::INT AS humidity,
           trunc(avg(visibility) OVER w)::INT AS visibility,
           trunc(round(avg(wind_speed) OVER w, 9)) AS wind_speed,
           trunc(avg(wind_deg) OVER w)::INT AS wind_deg, avg(wind_gust) OVER w AS wind_gust,
           avg(clouds_all) OVER w AS clouds_all, is_forecast
    FROM stored_hours SEMI JOIN weather_silver USING (city_id)
    WHERE year(stated) IN (2023, 2024)
    WINDOW w AS (PARTITION BY city_id, stated::DATE)
    QUALIFY created_on = max(created_on) OVER (PARTITION BY stated::DATE)
)
SELECT * EXCLUDE (obs_id) FROM kept
UNION ALL
SELECT * EXCLUDE (obs_id) REPLACE (time_id + 1 AS time_id, true AS is_forecast)
FROM kept
QUALIFY row_number() OVER (
    PARTITION BY city_id ORDER BY time_id DESC, observed_at DESC, obs_id DESC
) <= 5
