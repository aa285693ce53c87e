SELECT city_id, make_timestamp((dt + timezone) * 1000000)::DATE AS local_date,
       min(temp) AS low_temp,
       first(observed_at ORDER BY temp, dt) FILTER (temp IS NOT NULL) AS low_at,
       max(temp) AS high_temp,
       first(observed_at ORDER BY temp DESC, dt) FILTER (temp IS NOT NULL) AS high_at,
       max(wind_gust) AS max_gust
FROM readings
WHERE timezone IS NOT NULL
GROUP BY ALL
