-- Requests and bad bodies per endpoint, UTC hour and status.
SELECT endpoint, date_trunc('hour', timezone('UTC', fetched_at)) AS hour_start, status, status = 200 AS ok,
       count(*) AS requests,
       count(*) FILTER (WHERE status = 200 AND CASE WHEN body IS NULL OR NOT json_valid(body) THEN true
                                                    ELSE json_type(body) = 'OBJECT' AND json_exists(body, '$.code') END) AS bad_body
FROM api_responses
GROUP BY endpoint, date_trunc('hour', timezone('UTC', fetched_at)), status
