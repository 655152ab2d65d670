-- The response archive with a flag for bodies that parse completely as JSON.
SELECT response_id, fetched_at, endpoint, symbol, bar_interval, request_limit, status, body,
       coalesce(json_valid(body), false) AS body_is_json
FROM api_responses
