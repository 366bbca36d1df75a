-- One row per valid application: product in 0..5 and flag 0, 1 or null.
SELECT DISTINCT app_id, product, flag
FROM applications
WHERE app_id IS NOT NULL AND product BETWEEN 0 AND 5 AND (flag IS NULL OR flag IN (0, 1))
