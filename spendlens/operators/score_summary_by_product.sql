-- Scored applications, null scores and score mean and range per model and credit product.
WITH s AS (SELECT DISTINCT app_id, model, score FROM model_scores),
a AS (SELECT DISTINCT app_id, product FROM applications)
SELECT s.model, a.product, count(s.score) AS scored, count(*) FILTER (WHERE s.score IS NULL) AS nulls,
       avg(s.score) AS mean_score, min(s.score) AS min_score, max(s.score) AS max_score
FROM s JOIN a ON a.app_id = s.app_id
GROUP BY s.model, a.product
