SELECT id AS raw_id,
       CASE WHEN regexp_full_match(id, ' *[+-]?[0-9]+ *')
            THEN try_cast(trim(id, ' ') AS BIGINT) END AS city_id,
       count(*) AS entries,
       CASE WHEN coalesce(trim(id, ' '), '') = '' THEN 'missing'
            WHEN city_id IS NULL THEN 'not_a_number' END AS reject_reason
FROM cities
GROUP BY id
