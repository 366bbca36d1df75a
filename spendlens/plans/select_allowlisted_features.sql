-- Kept feature columns in order: allow-listed names that exist, then de-scaled amount columns.
WITH fixed(column_name) AS (VALUES
    ('amnt_count'),
    ('amnt_mean'),
    ('amnt_max'),
    ('amnt_min'),
    ('amnt_sum'),
    ('amnt_median'),
    ('amnt_std'),
    ('amnt_zero_count'),
    ('amnt_zero_share'),
    ('amnt_rub_count'),
    ('amnt_rub_mean'),
    ('amnt_rub_max'),
    ('amnt_rub_min'),
    ('amnt_rub_sum'),
    ('amnt_rub_median'),
    ('amnt_rub_std'),
    ('amnt_rub_zero_count'),
    ('amnt_rub_zero_share'),
    ('hour_diff_mean'),
    ('hour_diff_max'),
    ('hour_diff_min'),
    ('hour_diff_sum'),
    ('hour_diff_median'),
    ('hour_diff_std'),
    ('days_before_mean'),
    ('days_before_max'),
    ('days_before_min'),
    ('days_before_sum'),
    ('days_before_median'),
    ('days_before_std'),
    ('card_type_nunique'),
    ('mcc_nunique'),
    ('mcc_category_nunique'),
    ('hour_nunique'),
    ('weekofyear_nunique'),
    ('currency_most_pop'),
    ('currency_most_pop_share'),
    ('operation_kind_most_pop'),
    ('operation_kind_most_pop_share'),
    ('card_type_most_pop'),
    ('card_type_most_pop_share'),
    ('operation_type_most_pop'),
    ('operation_type_most_pop_share'),
    ('operation_type_group_most_pop'),
    ('operation_type_group_most_pop_share'),
    ('ecommerce_flag_most_pop'),
    ('ecommerce_flag_most_pop_share'),
    ('payment_system_most_pop'),
    ('payment_system_most_pop_share'),
    ('mcc_most_pop'),
    ('mcc_most_pop_share'),
    ('city_most_pop'),
    ('city_most_pop_share'),
    ('mcc_category_most_pop'),
    ('mcc_category_most_pop_share'),
    ('day_of_week_most_pop'),
    ('day_of_week_most_pop_share'),
    ('hour_most_pop'),
    ('hour_most_pop_share'),
    ('weekofyear_most_pop'),
    ('weekofyear_most_pop_share')
), long AS (
    SELECT feature, value
    FROM (SELECT currency, operation_kind, card_type, operation_type, operation_type_group, ecommerce_flag,
                 payment_system, mcc, city, mcc_category, day_of_week, hour FROM transactions)
    UNPIVOT (value FOR feature IN (currency, operation_kind, card_type, operation_type,
        operation_type_group, ecommerce_flag, payment_system, mcc, city, mcc_category, day_of_week, hour))
), pairs AS (
    SELECT DISTINCT feature, value FROM long
), existing AS (
    SELECT column_name FROM fixed
    UNION SELECT 'mean_' || feature || '_' || CAST(value AS VARCHAR) FROM pairs
    UNION SELECT 'count_' || feature || '_' || CAST(value AS VARCHAR) FROM pairs
), listed AS (
    SELECT column_name, min(position) AS o FROM feature_lists
    WHERE list_name = 'good_cols' AND column_name IN (SELECT column_name FROM existing)
    GROUP BY column_name
), rub(column_name, o) AS (VALUES ('amnt_rub_count', 0), ('amnt_rub_mean', 1), ('amnt_rub_max', 2), ('amnt_rub_min', 3), ('amnt_rub_sum', 4), ('amnt_rub_zero_count', 5), ('amnt_rub_median', 6), ('amnt_rub_std', 7), ('amnt_rub_zero_share', 8)
), rubs AS (
    SELECT column_name, o FROM rub
    WHERE column_name IN (SELECT column_name FROM existing)
      AND column_name NOT IN (SELECT column_name FROM listed)
)
SELECT CAST(row_number() OVER (ORDER BY part, o) AS INT) AS position, column_name
FROM (SELECT 0 AS part, o, column_name FROM listed UNION ALL SELECT 1 AS part, o, column_name FROM rubs)
