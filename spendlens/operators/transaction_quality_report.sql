-- Per application: repeated, conflicting, incomplete and invalid rows, numbering gaps and listing.
WITH d AS (SELECT *, count(*) AS copies FROM transactions GROUP BY ALL),
s AS (SELECT feature, cardinality FROM embedding_sizes),
c AS (
    SELECT *, count(*) OVER (PARTITION BY app_id, transaction_number) AS variants,
           (currency IS NULL)::INT + (operation_kind IS NULL)::INT + (card_type IS NULL)::INT
           + (operation_type IS NULL)::INT + (operation_type_group IS NULL)::INT + (ecommerce_flag IS NULL)::INT
           + (payment_system IS NULL)::INT + (income_flag IS NULL)::INT + (mcc IS NULL)::INT + (country IS NULL)::INT
           + (city IS NULL)::INT + (mcc_category IS NULL)::INT + (day_of_week IS NULL)::INT + (hour IS NULL)::INT
           + (weekofyear IS NULL)::INT + (amnt IS NULL)::INT + (days_before IS NULL)::INT + (hour_diff IS NULL)::INT AS nulls
    FROM d
), v AS (
    SELECT *,
           NOT (app_id IS NOT NULL AND transaction_number IS NOT NULL AND transaction_number >= 1 AND variants = 1
             AND coalesce(days_before >= 0, true) AND coalesce(hour_diff >= -1, true) AND coalesce(NOT amnt < 0, true)
             AND coalesce(currency BETWEEN 0 AND (SELECT cardinality FROM s WHERE feature = 'currency'), true)
             AND coalesce(operation_kind BETWEEN 0 AND (SELECT cardinality FROM s WHERE feature = 'operation_kind'), true)
             AND coalesce(card_type BETWEEN 0 AND (SELECT cardinality FROM s WHERE feature = 'card_type'), true)
             AND coalesce(operation_type BETWEEN 0 AND (SELECT cardinality FROM s WHERE feature = 'operation_type'), true)
             AND coalesce(operation_type_group BETWEEN 0 AND (SELECT cardinality FROM s WHERE feature = 'operation_type_group'), true)
             AND coalesce(ecommerce_flag BETWEEN 0 AND (SELECT cardinality FROM s WHERE feature = 'ecommerce_flag'), true)
             AND coalesce(payment_system BETWEEN 0 AND (SELECT cardinality FROM s WHERE feature = 'payment_system'), true)
             AND coalesce(income_flag BETWEEN 0 AND (SELECT cardinality FROM s WHERE feature = 'income_flag'), true)
             AND coalesce(mcc BETWEEN 0 AND (SELECT cardinality FROM s WHERE feature = 'mcc'), true)
             AND coalesce(country BETWEEN 0 AND (SELECT cardinality FROM s WHERE feature = 'country'), true)
             AND coalesce(city BETWEEN 0 AND (SELECT cardinality FROM s WHERE feature = 'city'), true)
             AND coalesce(mcc_category BETWEEN 0 AND (SELECT cardinality FROM s WHERE feature = 'mcc_category'), true)
             AND coalesce(day_of_week BETWEEN 0 AND (SELECT cardinality FROM s WHERE feature = 'day_of_week'), true)
             AND coalesce(hour BETWEEN 0 AND (SELECT cardinality FROM s WHERE feature = 'hour'), true)
             AND coalesce(weekofyear BETWEEN 0 AND (SELECT cardinality FROM s WHERE feature = 'weekofyear'), true)) AS bad
    FROM c
), k AS (
    SELECT app_id, transaction_number, sum(copies) AS rows, count(*) AS variants, sum(copies * nulls) AS null_cells,
           sum(copies) FILTER (WHERE isnan(amnt)) AS nan_amnt, sum(copies) FILTER (WHERE bad) AS invalid
    FROM v GROUP BY ALL
)
SELECT app_id, sum(rows)::BIGINT AS rows, (sum(rows) - sum(variants))::BIGINT AS repeated,
       count(*) FILTER (WHERE variants > 1) AS conflicting, sum(null_cells)::BIGINT AS null_cells,
       coalesce(sum(nan_amnt), 0)::BIGINT AS nan_amnt, coalesce(sum(invalid), 0)::BIGINT AS invalid,
       (max(transaction_number) - count(transaction_number))::BIGINT AS gaps,
       app_id IN (SELECT app_id FROM applications) AS listed
FROM k GROUP BY app_id
