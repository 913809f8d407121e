-- Request bodies sent under two or more request ids.
WITH s AS (SELECT DISTINCT * FROM submissions WHERE body IS NOT NULL)
SELECT min(request_id) AS first_request_id, count(*) AS copies,
       timezone('UTC', min(received_at)) AS first_received_at, timezone('UTC', max(received_at)) AS last_received_at
FROM s GROUP BY body HAVING count(*) >= 2
