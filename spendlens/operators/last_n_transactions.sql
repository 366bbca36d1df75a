-- Each application's latest 750 transactions by transaction number.
SELECT app_id, transaction_number, currency, operation_kind, card_type, operation_type, operation_type_group, ecommerce_flag, payment_system, income_flag, mcc, country, city, mcc_category, day_of_week, hour, weekofyear, amnt, days_before, hour_diff
FROM (SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY transaction_number DESC) AS rn FROM transactions)
WHERE rn <= 750
