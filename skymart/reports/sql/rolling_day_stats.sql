SELECT a.city_id, a.hour_start, count(*) AS hours_present, avg(b.temp) AS avg_temp,
       min(b.temp) AS min_temp, max(b.temp) AS max_temp,
       max(a.pressure::BIGINT - b.pressure) FILTER (a.back = 3) AS pressure_change
FROM (SELECT *, unnest(range(24)) AS back FROM hourly) a
JOIN hourly b ON b.city_id = a.city_id AND b.hour = a.hour - a.back
GROUP BY ALL
