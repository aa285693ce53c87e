WITH forecasts AS (SELECT *, unnest(range(1, 6))::INT AS lead_hours FROM hourly_temps),
errors AS (
    SELECT a.lead_hours, list_sort(list(b.temp - a.day_mean_so_far)) AS sorted, count(*) AS n
    FROM forecasts a JOIN hourly_temps b ON b.city_id = a.city_id AND b.hour = a.hour + a.lead_hours
    WHERE b.day < DATE '2024-12-20'
    GROUP BY a.lead_hours
), bands AS MATERIALIZED (
    SELECT lead_hours, sorted[(5 * n + 99) // 100] AS low, sorted[(95 * n + 99) // 100] AS high
    FROM errors
)
SELECT city_id, hour_start AS anchor_hour, lead_hours, day_mean_so_far AS forecast_temp,
       forecast_temp + low AS lower_temp, forecast_temp + high AS upper_temp
FROM forecasts LEFT JOIN bands USING (lead_hours)
WHERE day >= DATE '2024-12-20'
