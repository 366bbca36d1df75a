-- Mean binary cross-entropy per model: from logits for recurrent models, probabilities otherwise.
WITH s AS (SELECT DISTINCT app_id, model, score FROM model_scores),
l AS (SELECT DISTINCT app_id, flag FROM applications WHERE flag IS NOT NULL),
p AS (
    SELECT s.model, s.score AS z, l.flag::DOUBLE AS y,
           least(greatest(s.score, 1e-15), 1 - 1e-15) AS q
    FROM s JOIN l ON l.app_id = s.app_id WHERE s.score IS NOT NULL
), a AS (
    SELECT model, count(*) AS n,
           avg(CASE WHEN model LIKE 'nn\_%' ESCAPE '\' THEN greatest(z, 0) - z * y + ln(1 + exp(-abs(z)))
                    ELSE -(y * ln(q) + (1 - y) * ln(1 - q)) END) AS log_loss
    FROM p GROUP BY model
)
SELECT m.model, coalesce(a.n, 0) AS n, a.log_loss
FROM (SELECT DISTINCT model FROM model_scores) m LEFT JOIN a ON a.model = m.model
