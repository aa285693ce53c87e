SELECT * FROM current_cities
