WITH spans AS (
    SELECT *, lead(hour) OVER city AS next_hour, lead(temp) OVER city AS next_temp
    FROM hourly_temps
    WINDOW city AS (PARTITION BY city_id ORDER BY hour)
    QUALIFY next_hour - hour <= 6
)
SELECT city_id, hour_start, temp, false AS filled FROM hourly_temps
UNION ALL
SELECT city_id, to_timestamp(missing * 3600),
       temp + (next_temp - temp) * (missing - hour) / (next_hour - hour), true
FROM (SELECT *, unnest(range(hour + 1, next_hour)) AS missing FROM spans)
