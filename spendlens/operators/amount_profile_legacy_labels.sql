-- Amount profile with the shifted labels the boosted models were trained on.
WITH t AS (
    SELECT app_id, CASE WHEN isnan(amnt) THEN NULL ELSE amnt END AS a
    FROM transactions
), r AS (
    SELECT app_id, a, exp(17.8209 * a) - 1 AS rub FROM t
)
SELECT app_id,
       count(a) AS amnt_count,
       avg(a) AS amnt_mean,
       max(a) AS amnt_max,
       min(a) AS amnt_min,
       coalesce(sum(a), 0) AS amnt_sum,
       stddev_samp(a) AS amnt_median,
       CAST(nullif(count(*) FILTER (WHERE a = 0), 0) AS DOUBLE) AS amnt_std,
       median(a) AS amnt_zero_count,
       median(a) / nullif(count(a), 0) AS amnt_zero_share,
       count(rub) AS amnt_rub_count,
       avg(rub) AS amnt_rub_mean,
       max(rub) AS amnt_rub_max,
       min(rub) AS amnt_rub_min,
       coalesce(sum(rub), 0) AS amnt_rub_sum,
       stddev_samp(rub) AS amnt_rub_median,
       CAST(nullif(count(*) FILTER (WHERE a = 0), 0) AS DOUBLE) AS amnt_rub_std,
       median(rub) AS amnt_rub_zero_count,
       median(rub) / nullif(count(a), 0) AS amnt_rub_zero_share
FROM r
GROUP BY app_id
