SELECT table_name, make_timestamp(started)::DATE AS run_date, count(*) AS runs,
       count(*) FILTER (status = 'COMPLETED') AS completed,
       avg(took) FILTER (status = 'COMPLETED') AS avg_seconds,
       max(took) FILTER (status = 'COMPLETED') AS max_seconds, max(pause) AS max_pause_seconds
FROM (
    SELECT *, epoch_us(process_start_time) AS started,
           (epoch_us(process_end_time) - started) / 1e6 AS took,
           (started - lag(started) OVER (PARTITION BY table_name ORDER BY started, id)) / 1e6
               AS pause
    FROM load_log
)
GROUP BY ALL
