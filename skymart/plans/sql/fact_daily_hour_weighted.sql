SELECT * EXCLUDE (east, north),
       CASE WHEN sqrt(east ** 2 + north ** 2) >= 0.000001
            THEN round((degrees(atan2(east, north)) + 360) % 360, 3) % 360 END AS mean_wind_deg
FROM (
    SELECT city_id, date_key_id, count(*) AS hourly_rows, avg(temp) AS avg_temperature,
           avg(humidity) AS avg_humidity, avg(wind_speed) AS avg_wind_speed,
           sum(sin(radians(wind_deg))) FILTER (wind_speed > 0) AS east,
           sum(cos(radians(wind_deg))) FILTER (wind_speed > 0) AS north
    FROM hourly
    GROUP BY ALL
)
