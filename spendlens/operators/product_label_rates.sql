-- Applications per credit product: listed, labelled, defaulted and with transactions.
WITH a AS (SELECT DISTINCT app_id, product, flag FROM applications),
     tx AS (SELECT DISTINCT app_id FROM transactions)
SELECT product,
       count(DISTINCT a.app_id) AS apps,
       count(DISTINCT a.app_id) FILTER (WHERE flag IS NOT NULL) AS labelled,
       count(DISTINCT a.app_id) FILTER (WHERE flag = 1) AS positives,
       (count(DISTINCT a.app_id) FILTER (WHERE flag = 1))
           / nullif(count(DISTINCT a.app_id) FILTER (WHERE flag IS NOT NULL), 0) AS rate,
       count(DISTINCT a.app_id) FILTER (WHERE tx.app_id IS NOT NULL) AS with_transactions
FROM a LEFT JOIN tx ON tx.app_id = a.app_id
GROUP BY product
