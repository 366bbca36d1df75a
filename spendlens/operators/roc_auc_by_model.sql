-- Exact ROC AUC of each model's scores against the labels, ties counting one half.
WITH s AS (SELECT DISTINCT app_id, model, score FROM model_scores),
l AS (SELECT DISTINCT app_id, flag FROM applications WHERE flag IS NOT NULL),
p AS (SELECT s.model, s.score, l.flag FROM s JOIN l ON l.app_id = s.app_id WHERE s.score IS NOT NULL),
r AS (SELECT model, flag, rank() OVER (PARTITION BY model ORDER BY score) + (count(*) OVER (PARTITION BY model, score) - 1) / 2.0 AS rk FROM p),
a AS (SELECT model, count(*) AS n, sum(flag)::BIGINT AS pos, sum(rk) FILTER (WHERE flag = 1) AS rs FROM r GROUP BY model)
SELECT m.model, coalesce(a.n, 0) AS n, coalesce(a.pos, 0) AS positives,
       CASE WHEN a.pos > 0 AND a.n - a.pos > 0 THEN (a.rs - a.pos * (a.pos + 1) / 2.0) / (a.pos * (a.n - a.pos)) END AS auc
FROM (SELECT DISTINCT model FROM model_scores) m LEFT JOIN a ON a.model = m.model
