SELECT city_id, date_key_id, count(*) FILTER (known) AS readings_at_close,
       count(*) AS readings_final, avg(temp) FILTER (known) AS avg_temp_at_close,
       avg(temp) AS avg_temp_final, max(created_on) FILTER (NOT known) AS last_restated
FROM (SELECT *, epoch_us(created_on) < epoch_us(day + 1) AS known FROM readings)
GROUP BY ALL
