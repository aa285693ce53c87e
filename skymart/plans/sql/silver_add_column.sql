SELECT load_run_id, count(*) AS stored_rows, count(feels_like) AS feels_like_rows,
       avg(temp) AS avg_temp, avg(feels_like) AS avg_feels_like
FROM (
    SELECT load_run_id, temp, NULL::DOUBLE AS feels_like FROM weather_silver
    UNION ALL
    SELECT load_run_id, result.main.temp, result.main.feels_like FROM weather_bronze
)
GROUP BY load_run_id
