WITH v AS (
    SELECT 'amnt' AS feature, amnt AS x FROM transactions
    UNION ALL SELECT 'days_before', days_before::DOUBLE FROM transactions
    UNION ALL SELECT 'hour_diff', hour_diff::DOUBLE FROM transactions
), placed AS (
    SELECT feature, x, row_number() OVER (PARTITION BY feature ORDER BY x) AS place, count(*) OVER (PARTITION BY feature) AS n
    FROM v WHERE x IS NOT NULL AND NOT isnan(x)
), edges AS (
    SELECT p.feature, list_sort(list(DISTINCT p.x)) AS edges
    FROM placed p JOIN embedding_sizes s USING (feature), range(1, 100) k(k)
    WHERE k.k < s.cardinality AND p.place = (k.k * p.n + s.cardinality - 1) // s.cardinality
    GROUP BY p.feature
)
SELECT feature, coalesce(edges, []::DOUBLE[]) AS edges
FROM (SELECT DISTINCT feature FROM v) LEFT JOIN edges USING (feature)
