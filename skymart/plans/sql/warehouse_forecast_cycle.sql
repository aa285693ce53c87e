WITH actual AS (
    SELECT city_id, dt // 3600 AS hour, temp, temp_min, temp_max, pressure, humidity, visibility,
           wind_speed, wind_deg, wind_gust, clouds_all
    FROM refreshed_silver
    WHERE city_id IS NOT NULL AND dt >= epoch(DATE '2023-01-01') AND dt < epoch(DATE '2025-01-01')
    QUALIFY row_number() OVER (
        PARTITION BY city_id, hour ORDER BY appended DESC, created_on DESC, dt DESC, obs_id DESC
    ) = 1
),
last_days AS (
    SELECT * FROM actual QUALIFY hour // 24 = max(hour // 24) OVER (PARTITION BY city_id)
),
fact AS (
    SELECT *, false AS is_forecast FROM actual
    UNION ALL
    SELECT city_id, max(hour) + ahead, avg(temp), avg(temp_min), avg(temp_max),
           trunc(avg(pressure))::INT, trunc(avg(humidity))::INT, trunc(avg(visibility))::INT,
           avg(wind_speed), trunc(avg(wind_deg))::INT, avg(wind_gust), avg(clouds_all), true
    FROM last_days, range(1, 6) AS coming(ahead)
    GROUP BY city_id, ahead
)
SELECT city_id, strftime(make_timestamp(hour * 3600000000), '%Y%m%d') AS date_key_id,
       (hour % 24 + 1)::INT AS time_id, * EXCLUDE (city_id, hour)
FROM fact
