WITH RECURSIVE freezing AS (
    SELECT DISTINCT date_key_id, city_id
    FROM readings SEMI JOIN placed_cities USING (city_id)
    WHERE temp < 273.15
), links AS MATERIALIZED (
    SELECT f.date_key_id, d.city_id, d.other_id
    FROM city_distances d JOIN freezing f ON f.city_id = d.other_id
    WHERE d.metres <= 30000
), reached AS (
    SELECT date_key_id, city_id AS origin, city_id FROM freezing
    UNION
    SELECT date_key_id, origin, other_id FROM reached JOIN links USING (date_key_id, city_id)
)
SELECT date_key_id, origin AS city_id, min(reached.city_id) AS region_id, count(*) AS region_size
FROM reached
GROUP BY date_key_id, origin
