-- Payloads that reached one partition at two or more offsets.
WITH r AS (SELECT DISTINCT "partition", "offset", "timestamp", "value" FROM reaction_topic)
SELECT "partition", min("offset") AS first_offset, count(*) AS copies,
       timezone('UTC', min("timestamp")) AS first_time, timezone('UTC', max("timestamp")) AS last_time
FROM r GROUP BY "partition", "value" HAVING count(*) >= 2
