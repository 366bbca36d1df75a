-- Exact distinct non-null values per application of five coded features.
SELECT app_id,
       count(DISTINCT card_type) AS card_type_nunique,
       count(DISTINCT mcc) AS mcc_nunique,
       count(DISTINCT mcc_category) AS mcc_category_nunique,
       count(DISTINCT hour) AS hour_nunique,
       count(DISTINCT weekofyear) AS weekofyear_nunique
FROM transactions
GROUP BY app_id
