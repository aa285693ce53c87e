SELECT city_id,
       (row_number() OVER (PARTITION BY city_id ORDER BY round(metres), other_id))::INT AS place,
       other_id AS neighbour_id, round(metres)::BIGINT AS distance_m
FROM city_distances
QUALIFY place <= 3
