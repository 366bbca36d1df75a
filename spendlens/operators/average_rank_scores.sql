-- Averaged-tie ascending rank of each application's score within its model.
WITH s AS (SELECT DISTINCT app_id, model, score FROM model_scores),
r AS (SELECT model, score, count(*) AS c FROM s WHERE score IS NOT NULL GROUP BY ALL),
p AS (
    SELECT model, score, c,
           coalesce(sum(c) OVER (PARTITION BY model ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
    FROM r
)
SELECT s.app_id, s.model, s.score, p.below + (p.c + 1) / 2.0 AS score_rank
FROM s LEFT JOIN p ON p.model = s.model AND p.score = s.score
