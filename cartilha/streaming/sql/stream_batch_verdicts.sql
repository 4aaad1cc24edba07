SELECT
    batch_id,
    count(*) FILTER (outcome <> 'blank') AS messages,
    count(*) FILTER (outcome = 'malformed') AS malformed,
    count(*) FILTER (outcome = 'missing_field') AS incomplete,
    count(body) - count(DISTINCT json_extract(body, 'event_id')) FILTER (event_id IS NOT NULL) AS surplus_ids,
    malformed + incomplete + surplus_ids = 0 AS accepted
FROM judged_messages
GROUP BY batch_id
