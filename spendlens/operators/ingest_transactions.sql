-- Distinct valid transaction rows: codes in range, sane numbers, no conflicting copies of a key.
WITH d AS (SELECT DISTINCT * FROM transactions),
c AS (SELECT *, count(*) OVER (PARTITION BY app_id, transaction_number) AS variants FROM d),
s AS (SELECT feature, cardinality FROM embedding_sizes)
SELECT app_id, transaction_number, currency, operation_kind, card_type, operation_type, operation_type_group,
       ecommerce_flag, payment_system, income_flag, mcc, country, city, mcc_category, day_of_week, hour,
       weekofyear, amnt, days_before, hour_diff
FROM c
WHERE app_id IS NOT NULL AND transaction_number IS NOT NULL AND transaction_number >= 1 AND variants = 1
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
  AND coalesce(weekofyear BETWEEN 0 AND (SELECT cardinality FROM s WHERE feature = 'weekofyear'), true)
