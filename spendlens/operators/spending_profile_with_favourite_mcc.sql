-- Spending profile and favourite merchant code per application, with its product and label.
WITH t AS (
    SELECT app_id, mcc, CASE WHEN isnan(amnt) THEN NULL ELSE amnt END AS a FROM transactions
), p AS (
    SELECT app_id, count(a) AS amnt_count, avg(exp(17.8209 * a) - 1) AS amnt_rub_mean,
           (count(*) FILTER (WHERE a = 0)) / nullif(count(a), 0) AS amnt_zero_share
    FROM t GROUP BY app_id
), h AS (
    SELECT app_id, mcc, count(*) AS n FROM t WHERE mcc IS NOT NULL GROUP BY ALL
), m AS (
    SELECT app_id, mcc, n / sum(n) OVER (PARTITION BY app_id) AS share,
           row_number() OVER (PARTITION BY app_id ORDER BY n DESC, mcc) AS rn
    FROM h
), a AS (
    SELECT DISTINCT app_id, product, flag FROM applications
)
SELECT p.app_id, a.product, a.flag, p.amnt_count, p.amnt_rub_mean, p.amnt_zero_share,
       m.mcc AS mcc_most_pop, m.share AS mcc_most_pop_share
FROM p LEFT JOIN m ON m.app_id = p.app_id AND m.rn = 1
LEFT JOIN a ON a.app_id = p.app_id
