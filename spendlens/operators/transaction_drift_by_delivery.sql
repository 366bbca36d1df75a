WITH edges AS (
    SELECT any_value(edges) FILTER (feature = 'amnt') AS a, any_value(edges) FILTER (feature = 'days_before') AS d,
        any_value(edges) FILTER (feature = 'hour_diff') AS h
    FROM bin_edges
), once AS (
    SELECT DISTINCT * FROM transactions
), coded AS (
    SELECT delivery_id, once.* EXCLUDE (app_id, transaction_number) REPLACE (
        CASE WHEN amnt IS NOT NULL AND NOT isnan(amnt) THEN len(list_filter(a, lambda e: e <= amnt))::INT END AS amnt,
        CASE WHEN days_before IS NOT NULL THEN len(list_filter(d, lambda e: e <= days_before))::INT END AS days_before,
        CASE WHEN hour_diff IS NOT NULL THEN len(list_filter(h, lambda e: e <= hour_diff))::INT END AS hour_diff)
    FROM once JOIN transaction_deliveries USING (app_id, transaction_number), edges
), long AS (
    SELECT delivery_id, feature, coalesce(value, -999) AS value
    FROM coded UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (delivery_id))))
), totals AS (
    SELECT delivery_id, feature, count(*) AS n, count(*) FILTER (value = -999) / count(*) AS missing_share,
        lag(delivery_id) OVER (PARTITION BY feature ORDER BY delivery_id) AS previous_delivery
    FROM long GROUP BY delivery_id, feature
), shares AS (
    SELECT delivery_id, feature, value, count(*) / any_value(n) AS share FROM long JOIN totals USING (delivery_id, feature) GROUP BY ALL
), pairs AS (
    SELECT t.delivery_id, t.feature, v.value
    FROM totals t JOIN (SELECT DISTINCT feature, value FROM long) v USING (feature) WHERE previous_delivery IS NOT NULL
), distances AS (
    SELECT x.delivery_id, x.feature, sum(abs(coalesce(now.share, 0) - coalesce(old.share, 0))) / 2 AS distance
    FROM pairs x JOIN totals t USING (delivery_id, feature)
    LEFT JOIN shares now ON (now.delivery_id, now.feature, now.value) = (x.delivery_id, x.feature, x.value)
    LEFT JOIN shares old ON (old.delivery_id, old.feature, old.value) = (t.previous_delivery, x.feature, x.value)
    GROUP BY ALL
)
SELECT delivery_id, feature, n, missing_share, previous_delivery, distance FROM totals LEFT JOIN distances USING (delivery_id, feature)
