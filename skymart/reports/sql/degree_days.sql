SELECT city_id, year(day)::INT AS year, month(day)::INT AS month, count(*) AS days,
       sum(greatest(291.15 - temp, 0)) AS heating_degree_days,
       sum(greatest(temp - 291.15, 0)) AS cooling_degree_days
FROM (
    SELECT city_id, day, avg(temp) AS temp FROM hourly WHERE temp BETWEEN 180 AND 340 GROUP BY ALL
)
GROUP BY ALL
