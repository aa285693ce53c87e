SELECT DISTINCT city_id, city_name, lat, lon, country FROM weather_silver
