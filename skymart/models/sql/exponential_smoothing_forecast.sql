WITH series AS (
    SELECT city_id, count(*) AS hourly_rows, list([temp, 0] ORDER BY hour) AS steps,
           unnest(range(1, 10)) / 10 AS alpha
    FROM hourly_temps
    GROUP BY city_id
    HAVING count(*) >= 2
), trials AS (
    SELECT *,
           list_reduce(
               steps, lambda s, t: [s[1] + alpha * (t[1] - s[1]), s[2] + (t[1] - s[1]) ** 2]
           ) AS outcome
    FROM series
)
SELECT city_id, hourly_rows, alpha, sqrt(outcome[2] / (hourly_rows - 1)) AS rmse,
       outcome[1] AS forecast_temp
FROM (
    SELECT * FROM trials
    QUALIFY sqrt(outcome[2] / (hourly_rows - 1))
            <= min(sqrt(outcome[2] / (hourly_rows - 1))) OVER (PARTITION BY city_id) + 1e-9
)
QUALIFY alpha = min(alpha) OVER (PARTITION BY city_id)
