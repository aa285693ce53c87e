SELECT city_id, to_timestamp((hour - back) * 3600) AS period_start, count(*) AS readings,
       count(*) FILTER (wind_gust >= 17.2) AS gale_readings, max(wind_gust) AS max_gust,
       avg(wind_speed) AS avg_wind_speed
FROM (SELECT *, unnest(range(3)) AS back FROM (SELECT DISTINCT * FROM readings))
SEMI JOIN listed USING (city_id)
GROUP BY ALL
HAVING max_gust >= 17.2
