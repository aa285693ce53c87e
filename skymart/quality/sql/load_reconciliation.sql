WITH stored AS (
    SELECT 'weather_bronze' AS table_name, load_run_id, obs_id, to_timestamp(dt) AS taken
    FROM flat_bronze
    UNION ALL
    SELECT 'weather_silver', load_run_id, obs_id, to_timestamp(dt) FROM weather_silver
), logged AS (
    SELECT *, id AS load_run_id FROM load_log
    WHERE table_name IN ('weather_bronze', 'weather_silver')
)
SELECT table_name, load_run_id, count(obs_id) AS stored_rows, min(taken) AS first_at,
       max(taken) AS last_at,
       count(*) FILTER (taken < start_date_time OR taken > end_date_time) AS rows_outside,
       CASE WHEN status IS NULL THEN 'unlogged'
            WHEN count(obs_id) = 0 THEN 'no_rows'
            WHEN status <> 'COMPLETED' THEN 'unfinished'
            ELSE 'completed' END AS verdict
FROM stored FULL JOIN logged USING (table_name, load_run_id)
GROUP BY table_name, load_run_id, status
