-- Zero-amount rows per application and their share of non-missing amounts.
SELECT app_id,
       count(*) FILTER (WHERE amnt = 0) AS zero_rows,
       (count(*) FILTER (WHERE amnt = 0)) / nullif(count(CASE WHEN isnan(amnt) THEN NULL ELSE amnt END), 0) AS zero_share,
       count(*) FILTER (WHERE amnt = 0) > 0 AS has_zero
FROM transactions
GROUP BY app_id
