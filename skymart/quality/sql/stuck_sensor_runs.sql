WITH series AS (
    SELECT * FROM readings
    QUALIFY row_number() OVER (PARTITION BY city_id, dt ORDER BY created_on DESC, obs_id DESC) = 1
), islands AS (
    SELECT *,
           row_number() OVER (PARTITION BY city_id ORDER BY dt)
           - row_number() OVER (PARTITION BY city_id, temp, pressure, humidity ORDER BY dt) AS run
    FROM series
)
SELECT city_id, min(observed_at) AS started_at, max(observed_at) AS ended_at,
       count(*) AS readings, temp, pressure, humidity
FROM islands
WHERE temp IS NOT NULL AND pressure IS NOT NULL AND humidity IS NOT NULL
GROUP BY city_id, run, temp, pressure, humidity
HAVING count(*) >= 6
