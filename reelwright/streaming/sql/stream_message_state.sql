-- uses: clock, message_status_replay
SELECT message_id, state, state_since, claims,
       state = 'queued' AND state_since < (FROM clock) - INTERVAL 300 SECOND AS overdue
FROM message_status_replay
