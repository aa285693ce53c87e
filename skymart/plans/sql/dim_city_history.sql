WITH loads AS (
    SELECT *, (city_name, lat, lon, country) AS described
    FROM weather_silver
    WHERE city_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY city_id, created_on ORDER BY dt DESC NULLS LAST, obs_id DESC
    ) = 1
), changes AS (
    SELECT * FROM loads
    QUALIFY described IS DISTINCT FROM
            lag(described) OVER (PARTITION BY city_id ORDER BY created_on)
)
SELECT city_id, (row_number() OVER city)::INT AS version, city_name, lat, lon, country,
       created_on AS valid_from, lead(created_on) OVER city AS valid_to,
       valid_to IS NULL AS is_current
FROM changes
WINDOW city AS (PARTITION BY city_id ORDER BY created_on)
