SELECT c.country, date_key_id,
       (row_number() OVER (PARTITION BY c.country, date_key_id ORDER BY max(temp) DESC, city_id))
           ::INT AS place,
       city_id, c.city_name, max(temp) AS high_temp
FROM readings JOIN current_cities c USING (city_id)
WHERE temp IS NOT NULL AND c.country IS NOT NULL
GROUP BY c.country, date_key_id, city_id, c.city_name
QUALIFY place <= 5
