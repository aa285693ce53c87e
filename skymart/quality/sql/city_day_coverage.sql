WITH loaded AS (
    SELECT city_id, (created_on AT TIME ZONE 'UTC')::DATE AS load_date, load_run_id
    FROM weather_silver
    WHERE city_id IS NOT NULL
), spine AS (
    SELECT city_id,
           unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE
               AS load_date
    FROM loaded
    GROUP BY city_id
)
SELECT city_id, load_date, count(load_run_id) AS loaded_rows, count(DISTINCT load_run_id) AS loads,
       (load_date - max(CASE WHEN count(load_run_id) > 0 THEN load_date END)
                    OVER (PARTITION BY city_id ORDER BY load_date))::INT AS days_since_load
FROM spine LEFT JOIN loaded USING (city_id, load_date)
GROUP BY city_id, load_date
