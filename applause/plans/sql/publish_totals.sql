-- Records published per minute of create time, with the running total.
WITH r AS (SELECT DISTINCT "partition", "offset", "timestamp" FROM reaction_topic),
m AS (
    SELECT time_bucket(INTERVAL 1 MINUTE, timezone('UTC', "timestamp")) AS window_start, count(*) AS records
    FROM r GROUP BY 1
)
SELECT window_start, records, CAST(sum(records) OVER (ORDER BY window_start) AS BIGINT) AS running_total FROM m
