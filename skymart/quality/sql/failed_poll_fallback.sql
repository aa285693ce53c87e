SELECT f.request_id, f.city_id, f.requested_at, s.response_id AS fallback_response_id,
       s.requested_at AS fallback_at
FROM last_answers f
LEFT JOIN api_responses s
       ON s.city_id = f.city_id AND s.status = 200 AND s.requested_at <= f.requested_at
WHERE f.status IS DISTINCT FROM 200
QUALIFY row_number() OVER (
    PARTITION BY f.request_id ORDER BY s.requested_at DESC, s.response_id DESC
) = 1
