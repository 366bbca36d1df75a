-- What readers find after the last delivery: each model's scores come from the last delivery that has the model.
WITH s AS (
    SELECT DISTINCT delivery_id, app_id, model, CASE WHEN isnan(score) THEN NULL ELSE score END AS score FROM score_deliveries
)
SELECT app_id, model, delivery_id, score
FROM s JOIN (SELECT model, max(delivery_id) AS delivery_id FROM s GROUP BY model) USING (model, delivery_id)
