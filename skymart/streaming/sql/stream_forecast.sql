SELECT city_id, lead_hours, to_timestamp((max(hour) + lead_hours) * 3600) AS hour_start,
       avg(temp) AS temp, avg(wind_speed) AS wind_speed, trunc(avg(humidity))::INT AS humidity
FROM (
    SELECT *, unnest(range(1, 6))::INT AS lead_hours
    FROM (SELECT * FROM hourly QUALIFY day = max(day) OVER (PARTITION BY city_id))
)
GROUP BY city_id, lead_hours
