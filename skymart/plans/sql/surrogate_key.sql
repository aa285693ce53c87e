SELECT row_number() OVER (ORDER BY hour, city_id) AS fact_key, city_id, hour_start FROM hourly
