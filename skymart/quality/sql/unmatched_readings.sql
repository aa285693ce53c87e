SELECT obs_id, city_id, dt, load_run_id,
       CASE WHEN city_id IS NULL THEN 'no_city'
            WHEN dt IS NULL THEN 'no_time'
            WHEN dt < epoch(DATE '2023-01-01') THEN 'before_calendar'
            ELSE 'after_calendar' END AS reason,
       count(*) AS copies
FROM weather_silver ANTI JOIN readings USING (obs_id)
GROUP BY ALL
