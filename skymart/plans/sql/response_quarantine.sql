SELECT request_id, response_id, city_id, status, reason,
       regexp_replace(error, 'appid=[^\s&]+', 'appid=***', 'g') AS error
FROM last_answers
WHERE reason IS NOT NULL
