-- Per model: rows, repeats, conflicts, null-only applications, missing, unlisted and inactive ones.
WITH d AS (SELECT model, app_id, score, count(*) AS copies FROM model_scores GROUP BY ALL),
pa AS (SELECT model, app_id, sum(copies) AS rows, count(*) AS variants, count(score) AS filled FROM d GROUP BY ALL),
listed AS (SELECT DISTINCT app_id FROM applications),
active AS (SELECT DISTINCT app_id FROM transactions),
expected AS (SELECT app_id FROM listed WHERE app_id IN (SELECT app_id FROM active)),
f AS (
    SELECT pa.*, pa.app_id IN (SELECT app_id FROM listed) AS is_listed,
           pa.app_id IN (SELECT app_id FROM active) AS is_active
    FROM pa
)
SELECT model, sum(rows)::BIGINT AS rows, (sum(rows) - sum(variants))::BIGINT AS repeated,
       count(*) FILTER (WHERE variants > 1) AS conflicting,
       count(*) FILTER (WHERE filled = 0) AS null_scores,
       (SELECT count(*) FROM expected) - count(*) FILTER (WHERE is_listed AND is_active) AS missing,
       count(*) FILTER (WHERE NOT is_listed) AS unlisted,
       count(*) FILTER (WHERE is_listed AND NOT is_active) AS no_transactions
FROM f GROUP BY model
