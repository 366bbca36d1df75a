WITH s AS (
    SELECT DISTINCT delivery_id, app_id, model, CASE WHEN isnan(score) THEN NULL ELSE score END AS score FROM score_deliveries
), placed AS (
    SELECT *, row_number() OVER w AS place, count(*) OVER (PARTITION BY delivery_id, model) AS n
    FROM s WHERE score IS NOT NULL WINDOW w AS (PARTITION BY delivery_id, model ORDER BY score)
), d AS (
    SELECT delivery_id, model, list(score ORDER BY k) AS deciles
    FROM placed, range(1, 10) k(k) WHERE place = (k * n + 9) // 10 GROUP BY ALL
), m AS (
    SELECT delivery_id, model, count(score) AS n, avg(score) AS mean, any_value(deciles) AS deciles
    FROM s LEFT JOIN d USING (delivery_id, model) GROUP BY ALL
), p AS (
    SELECT a.*, (SELECT max(b.delivery_id) FROM m b WHERE b.model = a.model AND b.delivery_id < a.delivery_id AND b.n > 0) AS previous_delivery
    FROM m a
), moved AS (
    SELECT p.*, b.deciles AS old,
        list_max([abs(p.mean - b.mean)] || [abs(p.deciles[i] - b.deciles[i]) FOR i IN range(1, 10)]) AS shift
    FROM p LEFT JOIN m b ON b.model = p.model AND b.delivery_id = p.previous_delivery
)
SELECT delivery_id, model, n, mean, deciles, previous_delivery, shift, shift > 0.25 * (old[9] - old[1]) AS drifted FROM moved
