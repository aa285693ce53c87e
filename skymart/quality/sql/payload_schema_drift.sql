WITH declared AS (
    SELECT unnest(paths) AS path, shape
    FROM (VALUES
        (['main', 'clouds', 'sys', 'coord', 'wind'], '^\{'),
        (['weather'], '^\['),
        (['name', 'base', 'sys.country'], '^"'),
        (['visibility', 'timezone', 'dt', 'cod', 'id', 'main.pressure', 'main.humidity',
          'main.sea_level', 'main.grnd_level', 'sys.sunrise', 'sys.sunset', 'wind.deg'],
         '^-?[0-9]+$'),
        (['main.temp', 'main.feels_like', 'main.temp_min', 'main.temp_max', 'clouds.all',
          'coord.lon', 'coord.lat', 'wind.speed', 'wind.gust'], '^-?[0-9]')
    ) AS shapes(paths, shape)
), outer_members AS (
    SELECT response_id, requested_at, m.key AS path, m.value::VARCHAR AS text, 0 AS depth
    FROM parsed_responses, json_each(doc) m
    WHERE status = 200
), members AS (
    SELECT * FROM outer_members
    UNION ALL
    SELECT response_id, requested_at, o.path || '.' || m.key, m.value::VARCHAR, 1
    FROM outer_members o, json_each(o.text) m
    WHERE o.path IN ('main', 'clouds', 'sys', 'coord', 'wind') AND starts_with(o.text, '{')
)
SELECT m.path, CASE WHEN d.path IS NULL THEN 'unknown' ELSE 'mistyped' END AS issue,
       count(DISTINCT response_id) AS responses, min(requested_at) AS first_seen,
       max(requested_at) AS last_seen
FROM members m LEFT JOIN declared d ON m.path = d.path AND m.depth = contains(d.path, '.')::INT
WHERE d.path IS NULL OR (m.text <> 'null' AND NOT regexp_matches(m.text, d.shape))
GROUP BY ALL
