WITH actual AS (SELECT * FROM stored_hours WHERE NOT is_forecast),
anchor_days AS (
    SELECT city_id, date_trunc('hour', max(stated)) AS anchor, avg(temp) AS temp,
           avg(temp_min) AS temp_min, avg(temp_max) AS temp_max,
           trunc(avg(pressure))::INT AS pressure, trunc(avg(humidity))::INT AS humidity,
           trunc(avg(visibility))::INT AS visibility, avg(wind_speed) AS wind_speed,
           trunc(avg(wind_deg))::INT AS wind_deg, avg(wind_gust) AS wind_gust,
           avg(clouds_all) AS clouds_all
    FROM (
        SELECT * FROM actual QUALIFY stated::DATE = max(stated::DATE) OVER (PARTITION BY city_id)
    )
    GROUP BY city_id
), with_forecasts AS (
    SELECT * FROM actual
    UNION ALL BY NAME
    SELECT *, anchor + to_hours(ahead) AS stated, strftime(stated, '%Y%m%d') AS date_key_id,
           (hour(stated) + 1)::INT AS time_id, true AS is_forecast
    FROM (SELECT *, unnest(range(1, 6)) AS ahead FROM anchor_days)
)
SELECT city_id, date_key_id, time_id, stated AT TIME ZONE 'UTC' AS observed_at,
       temp, temp_min, temp_max, pressure, humidity, visibility, wind_speed, wind_deg, wind_gust,
       clouds_all,
       is_forecast
FROM with_forecasts
