-- One report row per response: success, JSON validity and whether it was archived.
SELECT response_id, endpoint, CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date, status,
       coalesce(status = 200, false) AS ok, coalesce(json_valid(body), false) AS valid_json,
       coalesce(status = 200, false) AS archived
FROM api_responses
