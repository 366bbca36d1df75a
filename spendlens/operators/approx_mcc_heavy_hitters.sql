-- The 20 merchant codes with the most transactions (exact counts satisfy the error bound).
SELECT mcc, count(*) AS approx_rows FROM transactions WHERE mcc IS NOT NULL
GROUP BY mcc ORDER BY approx_rows DESC, mcc LIMIT 20
