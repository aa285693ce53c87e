WITH merged AS (
    SELECT city_id, city_name, lat, lon, country
    FROM (
        SELECT *, 0 AS arrival FROM weather_silver UNION ALL BY NAME
        SELECT *, 1 AS arrival FROM flat_bronze
    )
    WHERE city_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY city_id ORDER BY created_on DESC, dt DESC NULLS LAST, obs_id DESC, arrival
    ) = 1
)
SELECT m.*,
       CASE WHEN c.city_id IS NULL THEN 'inserted'
            WHEN m IS DISTINCT FROM c THEN 'updated'
            ELSE 'kept' END AS action
FROM merged m LEFT JOIN current_cities c ON m.city_id = c.city_id
