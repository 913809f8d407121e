-- One validity interval per client_id: earliest connect to earliest disconnect at or after it.
WITH l AS (SELECT DISTINCT * FROM connection_log WHERE client_id IS NOT NULL),
c AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY ts, seq) AS rn FROM l WHERE action = 'connect'
    ) WHERE rn = 1
),
dflt AS (SELECT cluster_id FROM clusters ORDER BY ordinal LIMIT 1)
SELECT c.client_id, c.user_id, COALESCE(k.cluster_id, (SELECT cluster_id FROM dflt)) AS cluster_id, c.seq,
       timezone('UTC', c.ts) AS start_ts,
       (SELECT timezone('UTC', min(d.ts)) FROM l d
         WHERE d.client_id = c.client_id AND d.action = 'disconnect' AND d.ts >= c.ts) AS end_ts
FROM c LEFT JOIN clusters k ON k.cluster_id = split_part(trim(c.path, '/'), '/', 1)
