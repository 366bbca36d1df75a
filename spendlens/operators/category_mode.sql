-- Most frequent value per application and coded feature, smallest among ties, with its share.
WITH long AS (
    SELECT app_id, feature, value
    FROM (SELECT app_id, currency, operation_kind, card_type, operation_type, operation_type_group,
                 ecommerce_flag, payment_system, mcc, city, mcc_category, day_of_week, hour, weekofyear
          FROM transactions)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (currency, operation_kind, card_type, operation_type,
        operation_type_group, ecommerce_flag, payment_system, mcc, city, mcc_category, day_of_week,
        hour, weekofyear))
), hist AS (
    SELECT app_id, feature, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY app_id, feature ORDER BY n DESC, value) AS rn,
           sum(n) OVER (PARTITION BY app_id, feature) AS total
    FROM hist
), keys AS (
    SELECT DISTINCT app_id, feature FROM long
)
SELECT k.app_id, k.feature, r.value::INT AS most_pop, r.n / r.total AS most_pop_share
FROM keys k LEFT JOIN ranked r ON r.app_id = k.app_id AND r.feature = k.feature AND r.rn = 1
