WITH times AS (
    SELECT 'weather_bronze' AS table_name, to_timestamp(dt) AS instant, created_on FROM flat_bronze
    UNION ALL
    SELECT 'weather_silver', to_timestamp(dt), created_on FROM weather_silver
    UNION ALL
    SELECT 'hourly_weather', stated AT TIME ZONE 'UTC', created_on FROM stored_hours
)
SELECT table_name, count(created_on) AS stored_rows, count(instant) AS timed_rows,
       min(instant) AS first_at, max(instant) AS last_at,
       min(created_on) AS first_loaded, max(created_on) AS last_loaded
FROM (VALUES ('weather_bronze'), ('weather_silver'), ('hourly_weather')) AS layers(table_name)
LEFT JOIN times USING (table_name)
GROUP BY table_name
