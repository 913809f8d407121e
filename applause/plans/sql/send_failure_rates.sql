-- Sampled sends per cluster and hour: closed sockets, slow sends, failures.
WITH l AS (SELECT DISTINCT * FROM connection_log WHERE client_id IS NOT NULL),
c AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY ts, seq) AS rn FROM l WHERE action = 'connect'
    ) WHERE rn = 1
),
dflt AS (SELECT cluster_id FROM clusters ORDER BY ordinal LIMIT 1),
s AS (
    SELECT c.client_id, COALESCE(k.cluster_id, (SELECT cluster_id FROM dflt)) AS cluster_id
    FROM c LEFT JOIN clusters k ON k.cluster_id = split_part(trim(c.path, '/'), '/', 1)
),
a AS (SELECT DISTINCT * FROM send_attempts)
SELECT s.cluster_id, time_bucket(INTERVAL 1 HOUR, timezone('UTC', a.ts)) AS hour_start,
       count(*) AS attempts,
       count(*) FILTER (WHERE a.closed IS TRUE) AS closed,
       count(*) FILTER (WHERE a.latency_s > 5.0) AS slow,
       count(*) FILTER (WHERE a.closed IS TRUE OR a.latency_s > 5.0) AS failed,
       (count(*) FILTER (WHERE a.closed IS TRUE OR a.latency_s > 5.0)) / count(*) AS failure_rate
FROM a LEFT JOIN s ON s.client_id = a.client_id
GROUP BY 1, 2
