SELECT city_id, min(hour_start) AS first_hour, max(hour_start) AS last_hour,
       count(*) AS length_hours, min(temp) AS low_temp
FROM (
    SELECT *, hour - row_number() OVER (PARTITION BY city_id ORDER BY hour) AS spell
    FROM hourly
    WHERE temp < 273.15
)
GROUP BY city_id, spell
HAVING count(*) >= 3
