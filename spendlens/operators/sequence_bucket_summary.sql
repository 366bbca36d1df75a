-- Applications, labels, steps and padding share per padded length.
WITH t AS (
    SELECT app_id, row_number() OVER (PARTITION BY app_id ORDER BY transaction_number DESC) AS rn FROM transactions
), g AS (
    SELECT app_id, CAST(count(*) AS INT) AS sequence_length FROM t WHERE rn <= 750 GROUP BY app_id
), a AS (SELECT DISTINCT app_id, product, flag FROM applications),
p AS (
    SELECT g.app_id, a.flag, g.sequence_length, b.padded_length AS bucket_len
    FROM g JOIN a ON a.app_id = g.app_id JOIN length_buckets b ON b.sequence_length = g.sequence_length
)
SELECT bucket_len, count(*) AS apps, count(flag) AS labelled, count(*) FILTER (WHERE flag = 1) AS positives,
       sum(sequence_length)::BIGINT AS steps, (count(*) * bucket_len)::BIGINT AS cells,
       1 - sum(sequence_length) / (count(*) * bucket_len) AS padding_share
FROM p GROUP BY bucket_len
