SELECT city_id, (row_number() OVER (PARTITION BY city_id ORDER BY hour DESC))::INT AS recency,
       date_key_id, time_id, obs_id, temp
FROM hourly
QUALIFY recency <= 5
