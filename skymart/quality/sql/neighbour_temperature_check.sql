SELECT own.city_id, own.hour_start, own.temp, count(*) AS neighbours,
       median(other.temp) AS neighbour_median
FROM hourly_temps own
JOIN city_distances d ON d.city_id = own.city_id AND d.metres <= 30000
JOIN hourly_temps other ON other.city_id = d.other_id AND other.hour = own.hour
GROUP BY own.city_id, own.hour_start, own.temp
HAVING neighbours >= 2 AND round(abs(own.temp - neighbour_median), 6) > 5
