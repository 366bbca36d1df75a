-- Scoring batches of 128 applications within each (shard, padded length) group, in app_id order.
WITH t AS (
    SELECT app_id, row_number() OVER (PARTITION BY app_id ORDER BY transaction_number DESC) AS rn FROM transactions
), g AS (
    SELECT app_id, CAST(count(*) AS INT) AS sequence_length FROM t WHERE rn <= 750 GROUP BY app_id
), a AS (SELECT DISTINCT app_id FROM applications),
p AS (
    SELECT g.app_id, CAST(g.app_id % 50 AS INT) AS shard, b.padded_length AS bucket_len
    FROM g JOIN a ON a.app_id = g.app_id JOIN length_buckets b ON b.sequence_length = g.sequence_length
)
SELECT app_id, shard, bucket_len,
       CAST((row_number() OVER (PARTITION BY shard, bucket_len ORDER BY app_id) - 1) // 128 AS INT) AS batch_index
FROM p
