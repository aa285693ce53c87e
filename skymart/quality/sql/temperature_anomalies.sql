WITH centred AS (
    SELECT obs_id, city_id, observed_at, temp,
           median(temp) OVER (PARTITION BY city_id) AS city_median
    FROM (SELECT DISTINCT * FROM readings WHERE temp IS NOT NULL)
)
SELECT *, median(abs(temp - city_median)) OVER (PARTITION BY city_id) AS city_mad,
       (temp - city_median) / city_mad AS score
FROM centred
QUALIFY city_mad > 0 AND round(abs(score), 6) > 5
