-- Amount pivot cells of the twelve pivoted features in one long table.
WITH long AS (
    SELECT app_id, feature, value, a
    FROM (SELECT app_id, CASE WHEN isnan(amnt) THEN NULL ELSE amnt END AS a, currency, operation_kind,
                 card_type, operation_type, operation_type_group, ecommerce_flag, payment_system, mcc,
                 city, mcc_category, day_of_week, hour
          FROM transactions)
    UNPIVOT (value FOR feature IN (currency, operation_kind, card_type, operation_type,
        operation_type_group, ecommerce_flag, payment_system, mcc, city, mcc_category, day_of_week, hour))
)
SELECT app_id, feature, value::INT AS value, coalesce(avg(a), 0) AS mean_amnt, count(a) AS count_amnt
FROM long
GROUP BY ALL
