WITH limits(measure, low, high) AS (VALUES
    ('temp', 180, 340), ('temp_min', 180, 340), ('temp_max', 180, 340), ('pressure', 850, 1100),
    ('humidity', 0, 100), ('visibility', 0, 10000), ('wind_speed', 0, 120), ('wind_deg', 0, 360),
    ('wind_gust', 0, 120), ('clouds_all', 0, 100)
)
SELECT (created_on AT TIME ZONE 'UTC')::DATE AS load_date, measure, count(*) AS row_count,
       count(*) - count(value) AS null_count,
       count(*) FILTER (value NOT BETWEEN low AND high) AS out_of_range,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM weather_silver
UNPIVOT INCLUDE NULLS (value FOR measure IN (
    temp, temp_min, temp_max, pressure, humidity, visibility, wind_speed, wind_deg, wind_gust,
    clouds_all
))
JOIN limits USING (measure)
GROUP BY ALL
