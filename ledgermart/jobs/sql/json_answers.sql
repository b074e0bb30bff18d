-- Every answer once, with its body as `doc` if that is valid JSON.
SELECT DISTINCT response_id, source, timezone('UTC', fetch_time) AS fetch_time, request, state_id,
    if(json_valid(body), body, NULL) AS doc
FROM http_responses
