SELECT load_run_id, count(*) AS attempts, count(DISTINCT request_id) AS requests,
       count(DISTINCT request_id) FILTER (status = 200) AS succeeded,
       count(DISTINCT request_id) FILTER (status = 200 AND attempt = 1) AS first_try,
       count(*) FILTER (status = 429) AS throttled,
       count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors,
       count(*) FILTER (status IS NULL) AS unanswered,
       list(latency_ms ORDER BY latency_ms NULLS LAST)[(95 * count(latency_ms) + 99) // 100]
           AS p95_latency_ms
FROM (SELECT DISTINCT * FROM api_responses)
GROUP BY load_run_id
