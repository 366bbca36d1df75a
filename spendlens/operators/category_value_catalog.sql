-- Global values of each coded feature with row and application counts and a range check.
WITH long AS (
    SELECT app_id, feature, value
    FROM (SELECT app_id, currency, operation_kind, card_type, operation_type, operation_type_group,
                 ecommerce_flag, payment_system, mcc, city, mcc_category, day_of_week, hour, weekofyear
          FROM transactions)
    UNPIVOT (value FOR feature IN (currency, operation_kind, card_type, operation_type,
        operation_type_group, ecommerce_flag, payment_system, mcc, city, mcc_category, day_of_week,
        hour, weekofyear))
), v AS (
    SELECT feature, value, count(*) AS rows, count(DISTINCT app_id) AS apps FROM long GROUP BY ALL
)
SELECT v.feature, v.value::INT AS value, v.rows, v.apps,
       coalesce(v.value BETWEEN 0 AND e.cardinality, false) AS in_range
FROM v LEFT JOIN embedding_sizes e ON e.feature = v.feature
