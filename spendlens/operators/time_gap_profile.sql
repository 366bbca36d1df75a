-- Time-gap profile per application: statistics of hour_diff and days_before.
SELECT app_id,
       avg(hour_diff)::DOUBLE AS hour_diff_mean,
       max(hour_diff)::DOUBLE AS hour_diff_max,
       min(hour_diff)::DOUBLE AS hour_diff_min,
       coalesce(sum(hour_diff), 0)::DOUBLE AS hour_diff_sum,
       quantile_cont(hour_diff::DOUBLE, 0.5) AS hour_diff_median,
       stddev_samp(hour_diff) AS hour_diff_std,
       avg(days_before)::DOUBLE AS days_before_mean,
       max(days_before)::DOUBLE AS days_before_max,
       min(days_before)::DOUBLE AS days_before_min,
       coalesce(sum(days_before), 0)::DOUBLE AS days_before_sum,
       quantile_cont(days_before::DOUBLE, 0.5) AS days_before_median,
       stddev_samp(days_before) AS days_before_std
FROM transactions
GROUP BY app_id
