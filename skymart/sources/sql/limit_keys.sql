SELECT DISTINCT city_id FROM listed ORDER BY city_id LIMIT 5
