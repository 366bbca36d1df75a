-- Step position of each transaction from oldest to newest and its place from the end.
SELECT app_id, transaction_number,
       row_number() OVER (PARTITION BY app_id ORDER BY transaction_number) AS position,
       count(*) OVER (PARTITION BY app_id) + 1 - row_number() OVER (PARTITION BY app_id ORDER BY transaction_number) AS from_end
FROM transactions
