WITH judged AS (
    SELECT obs_id, city_id, dt,
           ['temp', 'temp_min', 'temp_max', 'pressure', 'humidity', 'visibility', 'wind_speed',
            'wind_deg', 'wind_gust', 'clouds_all'] AS names,
           [temp, temp_min, temp_max, pressure, humidity, visibility, wind_speed,
            wind_deg, wind_gust, clouds_all]::DOUBLE[] AS served,
           [180, 180, 180, 850, 0, 0, 0, 0, 0, 0] AS lows,
           [340, 340, 340, 1100, 100, 10000, 120, 360, 120, 100] AS highs,
           [CASE WHEN names[i] = 'wind_deg' AND served[i] = 360 THEN 0
                 WHEN served[i] BETWEEN lows[i] AND highs[i] THEN served[i]
                 WHEN i <= 3 AND served[i] + 273.15 BETWEEN 180 AND 340 THEN served[i] + 273.15
            END FOR i IN range(1, 11)] AS kept
    FROM weather_silver
)
SELECT obs_id, city_id, dt, kept[1] AS temp, kept[2] AS temp_min, kept[3] AS temp_max,
       kept[4]::INT AS pressure, kept[5]::INT AS humidity, kept[6]::INT AS visibility,
       kept[7] AS wind_speed, kept[8]::INT AS wind_deg, kept[9] AS wind_gust,
       kept[10] AS clouds_all,
       array_to_string([names[i] FOR i IN range(1, 11) IF kept[i] <> served[i]], ',') AS converted,
       array_to_string(
           [names[i] FOR i IN range(1, 11) IF kept[i] IS NULL AND served[i] IS NOT NULL], ','
       ) AS removed
FROM judged
