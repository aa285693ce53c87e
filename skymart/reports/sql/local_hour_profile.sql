SELECT city_id, isodow(wall_clock) >= 6 AS is_weekend, hour(wall_clock)::INT AS local_hour,
       count(*) AS hourly_rows, avg(temp) AS avg_temp, avg(humidity) AS avg_humidity,
       avg(clouds_all) AS avg_clouds_all
FROM (SELECT *, make_timestamp((dt + timezone) * 1000000) AS wall_clock FROM hourly)
WHERE timezone IS NOT NULL
GROUP BY ALL
