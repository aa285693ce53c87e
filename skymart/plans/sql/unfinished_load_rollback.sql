SELECT city_id, count(*) AS rows_before, count(*) FILTER (NOT removed) AS rows_after,
       count(DISTINCT load_run_id) FILTER (removed) AS loads_removed,
       max(created_on) FILTER (NOT removed) AS last_loaded
FROM (
    SELECT *, load_run_id IN (SELECT id FROM load_log WHERE status <> 'COMPLETED') AS removed
    FROM weather_silver
)
GROUP BY city_id
