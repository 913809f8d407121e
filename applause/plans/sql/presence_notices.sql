-- A joined notice per user's first connect line, a left notice per disconnect line.
WITH l AS (SELECT DISTINCT * FROM connection_log),
first_connect AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, seq) AS rn FROM l WHERE action = 'connect'
)
SELECT seq, user_id, 'joined' AS kind, timezone('UTC', ts) AS ts FROM first_connect WHERE rn = 1
UNION ALL
SELECT seq, user_id, 'left' AS kind, timezone('UTC', ts) AS ts FROM l WHERE action = 'disconnect'
