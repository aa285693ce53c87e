WITH failed AS (
    SELECT *, requested_at > lag(requested_at) OVER city + INTERVAL 90 MINUTES AS starts
    FROM (SELECT DISTINCT * FROM api_responses WHERE status IS DISTINCT FROM 200)
    WINDOW city AS (PARTITION BY city_id ORDER BY requested_at)
)
SELECT city_id, min(requested_at) AS started_at, max(requested_at) AS ended_at,
       count(*) AS failures, count(*) FILTER (status = 429) AS throttled,
       count(*) FILTER (status IS NULL) AS unanswered
FROM (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY city_id ORDER BY requested_at) AS incident
    FROM failed
)
GROUP BY city_id, incident
