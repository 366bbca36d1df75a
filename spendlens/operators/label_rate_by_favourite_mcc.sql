-- Default rate of labelled applications by their most frequent merchant code.
WITH h AS (
    SELECT app_id, mcc, count(*) AS n FROM transactions WHERE mcc IS NOT NULL GROUP BY ALL
), m AS (
    SELECT app_id, mcc FROM (
        SELECT app_id, mcc, row_number() OVER (PARTITION BY app_id ORDER BY n DESC, mcc) AS rn FROM h
    ) WHERE rn = 1
), tx AS (
    SELECT DISTINCT app_id FROM transactions
), a AS (
    SELECT DISTINCT app_id, flag FROM applications WHERE flag IS NOT NULL
)
SELECT m.mcc AS mcc_most_pop, count(*) AS apps, count(*) FILTER (WHERE a.flag = 1) AS positives,
       (count(*) FILTER (WHERE a.flag = 1)) / count(*) AS rate
FROM a JOIN tx ON tx.app_id = a.app_id
LEFT JOIN m ON m.app_id = a.app_id
GROUP BY m.mcc
