SELECT obs_id, city_id, date_key_id, time_id, avg(temp) OVER w AS temp,
       avg(temp_min) OVER w AS temp_min, avg(temp_max) OVER w AS temp_max,
       trunc(avg(pressure) OVER w)::INT AS pressure, trunc(avg(humidity) OVER w)::INT AS humidity,
       trunc(avg(visibility) OVER w)::INT AS visibility, avg(wind_speed) OVER w AS wind_speed,
       trunc(avg(wind_deg) OVER w)::INT AS wind_deg, avg(wind_gust) OVER w AS wind_gust,
       avg(clouds_all) OVER w AS clouds_all
FROM stored_hours
WHERE NOT is_forecast
WINDOW w AS (PARTITION BY city_id, date_key_id)
