-- Each response marked ok exactly when its status is 200.
SELECT response_id, fetched_at, endpoint, symbol, bar_interval, status, coalesce(status = 200, false) AS ok
FROM api_responses
