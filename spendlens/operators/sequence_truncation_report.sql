-- Applications longer than 750 rows: rows, dropped rows, first kept and largest transaction number.
WITH t AS (
    SELECT app_id, transaction_number,
           row_number() OVER (PARTITION BY app_id ORDER BY transaction_number DESC) AS rn,
           count(*) OVER (PARTITION BY app_id) AS rows
    FROM transactions
)
SELECT app_id, max(rows) AS rows, max(rows) - 750 AS dropped,
       min(transaction_number) FILTER (WHERE rn <= 750) AS first_kept, max(transaction_number) AS max_number
FROM t GROUP BY app_id HAVING max(rows) > 750
