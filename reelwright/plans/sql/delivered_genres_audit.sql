SELECT message_id, task_id, recipient_address,
       trim(regexp_extract(body, 'Your genres:([^\n]*)', 1), ' ') AS genres_text,
       [trim(piece, ' ') FOR piece IN string_split(genres_text, ',') IF trim(piece, ' ') <> ''] AS genres
FROM outbox_messages
WHERE contains(body, 'Your genres:')
