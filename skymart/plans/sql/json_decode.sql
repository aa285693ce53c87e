SELECT response_id, doc IS NOT NULL AS decoded,
       try_cast(whole['visibility'] AS INT) AS visibility,
       try_cast(whole['timezone'] AS INT) AS timezone,
       number['main.temp'] AS main_temp, number['main.feels_like'] AS main_feels_like,
       number['main.temp_min'] AS main_temp_min, number['main.temp_max'] AS main_temp_max,
       try_cast(whole['main.pressure'] AS INT) AS main_pressure,
       try_cast(whole['main.humidity'] AS INT) AS main_humidity,
       try_cast(whole['main.sea_level'] AS INT) AS main_sea_level,
       try_cast(whole['main.grnd_level'] AS INT) AS main_grnd_level,
       number['clouds.all'] AS clouds_all, doc ->> '$.sys.country' AS sys_country,
       whole['sys.sunrise'] AS sys_sunrise, whole['sys.sunset'] AS sys_sunset, whole['dt'] AS dt,
       number['coord.lon'] AS coord_lon, number['coord.lat'] AS coord_lat, doc ->> '$.name' AS name,
       len(entries)::INT AS weather_count,
       [try_cast(regexp_extract((entry -> '$.id')::VARCHAR, '^-?[0-9]+$') AS INT)
        FOR entry IN entries] AS weather_id,
       [entry ->> '$.main' FOR entry IN entries] AS weather_main,
       [entry ->> '$.description' FOR entry IN entries] AS weather_description,
       [entry ->> '$.icon' FOR entry IN entries] AS weather_icon,
       try_cast(whole['cod'] AS INT) AS cod, whole['id'] AS id, number['wind.speed'] AS wind_speed,
       try_cast(whole['wind.deg'] AS INT) AS wind_deg, number['wind.gust'] AS wind_gust,
       doc ->> '$.base' AS base
FROM (
    SELECT *, CASE WHEN json_type(doc, '$.weather') = 'ARRAY'
                   THEN json_extract(doc, '$.weather[*]') END AS entries
    FROM judged_responses
)
