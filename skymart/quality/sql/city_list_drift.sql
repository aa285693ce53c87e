WITH entries AS (
    SELECT DISTINCT try_cast(trim(id, ' ') AS BIGINT) AS city_id, name, country, lat, lon
    FROM cities
    WHERE regexp_full_match(id, ' *[+-]?[0-9]+ *')
)
SELECT city_id, e.name AS listed_name, c.city_name, e.country AS listed_country, c.country,
       CASE WHEN abs(e.lat) <= 90 AND abs(c.lat) <= 90 AND abs(e.lon) <= 180 AND abs(c.lon) <= 180
            THEN round(2 * 6371000 * asin(least(1, sqrt(
                sin(radians(e.lat - c.lat) / 2) ** 2
                + cos(radians(e.lat)) * cos(radians(c.lat)) * sin(radians(e.lon - c.lon) / 2) ** 2
            ))))::BIGINT
       END AS distance_m,
       concat_ws(',', CASE WHEN e.name <> c.city_name THEN 'name' END,
                 CASE WHEN e.country <> c.country THEN 'country' END,
                 CASE WHEN distance_m > 1000 THEN 'position' END) AS differences
FROM entries e JOIN current_cities c USING (city_id)
WHERE differences <> ''
