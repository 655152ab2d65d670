-- Every response classified as usable or quarantined with the first failing reason.
WITH r AS (
    SELECT response_id, endpoint, status, body,
           CASE WHEN status IS DISTINCT FROM 200 THEN 'http_status'
                WHEN body IS NULL OR body = '' THEN 'empty_body'
                WHEN NOT json_valid(body) THEN 'not_json'
                WHEN json_type(body) = 'OBJECT' AND json_exists(body, '$.code') THEN 'error_object'
                WHEN endpoint = 'ticker' AND json_type(body) <> 'ARRAY' THEN 'wrong_shape'
                WHEN endpoint = 'klines' AND json_type(body) <> 'ARRAY' THEN 'wrong_shape'
                WHEN endpoint = 'depth' AND NOT (json_type(body) = 'OBJECT'
                     AND coalesce(json_type(body, '$.bids') = 'ARRAY', false)
                     AND coalesce(json_type(body, '$.asks') = 'ARRAY', false)) THEN 'wrong_shape'
           END AS reason
    FROM api_responses
)
SELECT response_id, endpoint, status, reason IS NULL AS usable, reason FROM r
