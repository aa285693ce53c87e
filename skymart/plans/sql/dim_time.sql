SELECT (h + 1)::INT AS time_id, printf('%02d:00:00', h) AS time, h::INT AS hour,
       count(city_id) AS readings, count(DISTINCT city_id) AS cities
FROM range(24) AS hours(h) LEFT JOIN readings ON readings.hour % 24 = h
GROUP BY h
