SELECT request_id, status, doc IS NOT NULL AS decoded, whole['id'] AS city_id,
       doc ->> '$.name' AS city_name, whole['dt'] AS dt, try_cast(whole['cod'] AS INT) AS cod,
       doc ->> '$.sys.country' AS country, number['main.temp'] AS temp,
       try_cast(whole['main.pressure'] AS INT) AS pressure, number['wind.speed'] AS wind_speed,
       number['clouds.all'] AS clouds_all,
       CASE WHEN json_type(doc, '$.weather') = 'ARRAY'
            THEN json_array_length(doc, '$.weather')::INT END AS conditions
FROM last_answers
