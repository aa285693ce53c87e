WITH pauses AS (
    SELECT city_id, hour - lag(hour) OVER (PARTITION BY city_id ORDER BY hour) AS pause
    FROM (
        SELECT DISTINCT city_id, floor(epoch(created_on) / 3600)::BIGINT AS hour
        FROM weather_silver
        WHERE city_id IS NOT NULL
    )
    QUALIFY pause IS NOT NULL
), usual AS (
    SELECT city_id, pause AS usual_hours
    FROM pauses
    GROUP BY city_id, pause
    QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY count(*) DESC, pause) = 1
)
SELECT city_id, usual_hours, count(*) + 1 AS loaded_hours, max(pause) AS longest_pause_hours,
       sum(greatest(pause // usual_hours - 1, 0))::BIGINT AS missed_loads
FROM pauses JOIN usual USING (city_id)
GROUP BY ALL
