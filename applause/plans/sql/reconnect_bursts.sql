-- Users with three or more connect lines in one UTC minute.
WITH l AS (SELECT DISTINCT * FROM connection_log WHERE action = 'connect')
SELECT user_id, time_bucket(INTERVAL 1 MINUTE, timezone('UTC', ts)) AS window_start,
       count(*) AS connects, count(DISTINCT client_id) AS clients
FROM l GROUP BY 1, 2 HAVING count(*) >= 3
