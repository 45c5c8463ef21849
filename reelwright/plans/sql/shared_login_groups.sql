WITH RECURSIVE uses AS (
    FROM (SELECT DISTINCT user_id, unnest(logins).ip_address AS address FROM accounts)
    WHERE address <> ''
    QUALIFY count(*) OVER (PARTITION BY address) <= 20
), reached AS (
    SELECT user_id, user_id AS source_id FROM accounts
    UNION
    SELECT other.user_id, source_id
    FROM reached JOIN uses own USING (user_id) JOIN uses other USING (address)
    WHERE source_id < other.user_id
)
SELECT user_id, min(source_id) AS group_id, count(*) OVER (PARTITION BY min(source_id)) AS group_size
FROM reached
GROUP BY user_id
