-- Amount pivot cells of mcc: mean and count of non-missing amnt per application and value.
SELECT app_id, mcc AS value, coalesce(avg(a), 0) AS mean_amnt, count(a) AS count_amnt
FROM (SELECT app_id, mcc, CASE WHEN isnan(amnt) THEN NULL ELSE amnt END AS a FROM transactions)
WHERE mcc IS NOT NULL
GROUP BY ALL
