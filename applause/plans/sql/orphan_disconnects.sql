-- Disconnect lines that close no connection.
WITH l AS (SELECT DISTINCT * FROM connection_log)
SELECT seq, timezone('UTC', ts) AS ts, client_id, user_id,
       CASE WHEN client_id IS NULL THEN 'no_client_id' ELSE 'no_connect' END AS reason
FROM l d
WHERE action = 'disconnect'
  AND (client_id IS NULL OR NOT EXISTS (
        SELECT 1 FROM l c WHERE c.action = 'connect' AND c.client_id = d.client_id AND c.ts <= d.ts))
