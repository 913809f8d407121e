-- The requested cluster when it exists exactly, else md5(user_id) spread over the clusters.
WITH l AS (SELECT DISTINCT * FROM connection_log WHERE action = 'connect'),
n AS (SELECT count(*) AS n FROM clusters)
SELECT l.seq, l.user_id,
       COALESCE(k.cluster_id, h.cluster_id) AS cluster_id,
       k.cluster_id IS NOT NULL AS named
FROM l
LEFT JOIN clusters k ON k.cluster_id = l.cluster_param
LEFT JOIN clusters h
       ON h.ordinal = CAST(('0x' || substr(md5(l.user_id), 1, 8))::UBIGINT % (SELECT n FROM n) AS INTEGER)
