SELECT message_id, batch_id, outcome AS reason, payload FROM judged_messages WHERE outcome NOT IN ('landed', 'blank')
