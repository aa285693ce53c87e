SELECT response_id, load_run_id, whole['dt'] AS dt, whole['id'] AS city_id,
       doc ->> '$.name' AS city_name, try_cast(whole['timezone'] AS INT) AS timezone,
       doc ->> '$.sys.country' AS country, number['coord.lat'] AS lat, number['coord.lon'] AS lon,
       number['main.temp'] AS temp, number['main.temp_min'] AS temp_min,
       number['main.temp_max'] AS temp_max, try_cast(whole['main.pressure'] AS INT) AS pressure,
       try_cast(whole['main.humidity'] AS INT) AS humidity,
       try_cast(whole['visibility'] AS INT) AS visibility, number['wind.speed'] AS wind_speed,
       try_cast(whole['wind.deg'] AS INT) AS wind_deg, number['wind.gust'] AS wind_gust,
       number['clouds.all'] AS clouds_all
FROM judged_responses
WHERE reason IS NULL
