SELECT city_id, sector, count(*) AS hourly_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY city_id) AS share,
       avg(wind_speed) AS avg_wind_speed, max(wind_gust) AS max_gust
FROM (
    SELECT *,
           CASE WHEN wind_speed = 0 THEN 'CALM'
                WHEN wind_speed > 0 AND wind_deg BETWEEN 0 AND 360
                THEN string_split('N NE E SE S SW W NW N', ' ')[round(wind_deg / 45)::INT + 1]
           END AS sector
    FROM hourly
)
WHERE sector IS NOT NULL
GROUP BY city_id, sector
