-- Subscriptions cut at their first failed send (closed, or slower than five seconds).
WITH l AS (SELECT DISTINCT * FROM connection_log WHERE client_id IS NOT NULL),
c AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY ts, seq) AS rn FROM l WHERE action = 'connect'
    ) WHERE rn = 1
),
dflt AS (SELECT cluster_id FROM clusters ORDER BY ordinal LIMIT 1),
s AS (
    SELECT c.client_id, c.user_id, COALESCE(k.cluster_id, (SELECT cluster_id FROM dflt)) AS cluster_id, c.ts AS start_ts,
           (SELECT min(d.ts) FROM l d WHERE d.client_id = c.client_id AND d.action = 'disconnect' AND d.ts >= c.ts) AS end_ts
    FROM c LEFT JOIN clusters k ON k.cluster_id = split_part(trim(c.path, '/'), '/', 1)
),
a AS (SELECT DISTINCT * FROM send_attempts),
e AS (
    SELECT s.*, (SELECT min(a.ts) FROM a
                 WHERE a.client_id = s.client_id AND (a.closed IS TRUE OR a.latency_s > 5.0)
                   AND a.ts >= s.start_ts AND (s.end_ts IS NULL OR a.ts < s.end_ts)) AS evicted_at
    FROM s
)
SELECT client_id, user_id, cluster_id, timezone('UTC', start_ts) AS start_ts, timezone('UTC', end_ts) AS end_ts,
       timezone('UTC', evicted_at) AS evicted_at,
       timezone('UTC', CASE WHEN end_ts IS NULL THEN evicted_at WHEN evicted_at IS NULL THEN end_ts
                            ELSE least(end_ts, evicted_at) END) AS effective_end,
       evicted_at IS NOT NULL AS evicted
FROM e
