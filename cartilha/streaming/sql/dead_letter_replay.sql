SELECT
    message_id, message.outcome AS reason,
    CASE
        WHEN widened_fault IS NOT NULL THEN 'still_invalid'
        WHEN message.event_id IN (SELECT event_id FROM alunos_stream UNION SELECT event_id FROM consume_stream)
            OR message_id > min(message_id) OVER (PARTITION BY message.event_id, widened_fault) THEN 'already_landed'
        ELSE 'recovered'
    END AS outcome,
    if(widened_fault IS NULL, message.event_id, NULL) AS event_id
FROM judged_messages AS message
WHERE message.outcome NOT IN ('landed', 'blank')
