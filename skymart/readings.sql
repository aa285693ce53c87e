-- The views that every job's SQL definition may use.
WITH
listed AS (
    SELECT try_cast(trim(id, ' ') AS BIGINT) AS city_id
    FROM cities
    WHERE regexp_full_match(id, ' *[+-]?[0-9]+ *') AND city_id IS NOT NULL
),
flat_bronze AS (
    SELECT obs_id, result.dt AS dt,
           strftime(make_timestamp(result.dt * 1000000), '%Y-%m-%d %H:%M:%S') AS date_text,
           result.id AS city_id, result.name AS city_name, result.timezone AS timezone,
           result.sys.country AS country, result.coord.lat AS lat, result.coord.lon AS lon,
           result.main.temp AS temp, result.main.temp_min AS temp_min,
           result.main.temp_max AS temp_max, result.main.pressure AS pressure,
           result.main.humidity AS humidity, result.visibility AS visibility,
           result.wind.speed AS wind_speed, result.wind.deg AS wind_deg,
           result.wind.gust AS wind_gust, result.clouds."all" AS clouds_all,
           load_run_id, created_on, created_by
    FROM weather_bronze
),
all_readings AS (
    SELECT *, make_timestamp(dt * 1000000)::DATE AS day, strftime(day, '%Y%m%d') AS date_key_id,
           dt // 3600 AS hour, (hour % 24 + 1)::INT AS time_id,
           to_timestamp(dt) AS observed_at, to_timestamp(hour * 3600) AS hour_start
    FROM (
        SELECT *, false AS pending FROM weather_silver
        UNION ALL BY NAME
        SELECT *, true AS pending FROM flat_bronze
    )
    WHERE city_id IS NOT NULL
      AND dt >= epoch(DATE '2023-01-01') AND dt < epoch(DATE '2025-01-01')
),
readings AS (SELECT * FROM all_readings WHERE NOT pending),
text_readings AS (
    SELECT *, try_strptime(date_text, '%Y-%m-%d %H:%M:%S') AS stated,
           strftime(stated, '%Y%m%d') AS date_key_id
    FROM weather_silver
    WHERE city_id IS NOT NULL AND year(stated) IN (2023, 2024)
      AND strftime(stated, '%Y-%m-%d %H:%M:%S') = date_text
),
hourly AS (
    SELECT * FROM readings
    QUALIFY row_number() OVER (
        PARTITION BY city_id, hour ORDER BY created_on DESC, dt DESC, obs_id DESC
    ) = 1
),
hourly_temps AS (
    SELECT city_id, day, hour, hour_start, temp,
           avg(temp) OVER (PARTITION BY city_id, day ORDER BY hour) AS day_mean_so_far
    FROM hourly
    WHERE temp IS NOT NULL
),
current_cities AS (
    SELECT city_id, city_name, lat, lon, country
    FROM weather_silver
    WHERE city_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY city_id ORDER BY created_on DESC, dt DESC NULLS LAST, obs_id DESC
    ) = 1
),
placed_cities AS (
    SELECT city_id, radians(lat) AS north, radians(lon) AS east
    FROM current_cities
    WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
),
city_distances AS (
    SELECT a.city_id, b.city_id AS other_id,
           2 * 6371000 * asin(least(1, sqrt(
               sin((a.north - b.north) / 2) ** 2
               + cos(a.north) * cos(b.north) * sin((a.east - b.east) / 2) ** 2
           ))) AS metres
    FROM placed_cities a JOIN placed_cities b ON a.city_id <> b.city_id
),
stored_hours AS (
    SELECT * EXCLUDE (parsed), forecast_flag IS NOT DISTINCT FROM 'True' AS is_forecast,
           CASE WHEN strftime(parsed, '%Y-%m-%d %H:%M:%S') = date_text THEN parsed END AS stated
    FROM (SELECT *, try_strptime(date_text, '%Y-%m-%d %H:%M:%S') AS parsed FROM hourly_weather)
),
parsed_responses AS (
    SELECT DISTINCT *,
           CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS doc
    FROM api_responses
),
-- `whole` and `number` map the path of each numeric field to its value, where that is fit.
judged_responses AS (
    SELECT *,
           ['id', 'dt', 'cod', 'timezone', 'visibility', 'coord.lat', 'coord.lon', 'main.temp',
            'main.temp_min', 'main.temp_max', 'main.pressure', 'main.humidity', 'wind.speed',
            'wind.deg', 'wind.gust', 'clouds.all', 'main.feels_like', 'main.sea_level',
            'main.grnd_level', 'sys.sunrise', 'sys.sunset'] AS paths,
           [json_extract(doc, '$.' || p)::VARCHAR FOR p IN paths] AS texts,
           map(paths, [try_cast(regexp_extract(t, '^-?[0-9]+$') AS BIGINT) FOR t IN texts])
               AS whole,
           map(paths, [try_cast(t AS DOUBLE) FOR t IN texts]) AS number,
           CASE WHEN status IS NULL THEN 'no_answer'
                WHEN status <> 200 THEN 'http_status'
                WHEN doc IS NULL THEN 'not_json'
                WHEN whole['id'] IS NULL THEN 'no_id'
                WHEN whole['dt'] IS NULL THEN 'no_dt'
           END AS reason
    FROM parsed_responses
),
last_answers AS (
    SELECT * FROM judged_responses
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY attempt DESC, response_id DESC) = 1
),
-- Silver after the listed cities' usable answers were appended, in a load later than all others.
refreshed_silver AS (
    SELECT *, false AS appended FROM weather_silver
    UNION ALL BY NAME
    SELECT true AS appended, response_id AS obs_id, whole['id'] AS city_id, whole['dt'] AS dt,
           number['main.temp'] AS temp, number['main.temp_min'] AS temp_min,
           number['main.temp_max'] AS temp_max, try_cast(whole['main.pressure'] AS INT) AS pressure,
           try_cast(whole['main.humidity'] AS INT) AS humidity,
           try_cast(whole['visibility'] AS INT) AS visibility, number['wind.speed'] AS wind_speed,
           try_cast(whole['wind.deg'] AS INT) AS wind_deg, number['wind.gust'] AS wind_gust,
           number['clouds.all'] AS clouds_all
    FROM last_answers SEMI JOIN listed USING (city_id)
    WHERE reason IS NULL
)
