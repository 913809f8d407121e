-- Each connect line's cluster from its request path, else the lowest-ordinal cluster.
WITH l AS (SELECT DISTINCT * FROM connection_log WHERE action = 'connect'),
dflt AS (SELECT cluster_id FROM clusters ORDER BY ordinal LIMIT 1)
SELECT l.seq, l.client_id, l.user_id, l.path, COALESCE(k.cluster_id, (SELECT cluster_id FROM dflt)) AS cluster_id
FROM l LEFT JOIN clusters k ON k.cluster_id = split_part(trim(l.path, '/'), '/', 1)
