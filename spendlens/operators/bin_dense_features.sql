-- Bin numbers of the scaled amount, days before and hour gap under the given edges.
WITH e AS (
    SELECT max(edges) FILTER (WHERE feature = 'amnt') AS ea,
           max(edges) FILTER (WHERE feature = 'days_before') AS ed,
           max(edges) FILTER (WHERE feature = 'hour_diff') AS eh
    FROM bin_edges
)
SELECT app_id, transaction_number,
       CAST(CASE WHEN amnt IS NULL OR isnan(amnt) THEN len(ea) ELSE len(list_filter(ea, lambda x: x <= amnt)) END AS INT) AS amnt_bin,
       CAST(CASE WHEN days_before IS NULL THEN len(ed) ELSE len(list_filter(ed, lambda x: x <= days_before)) END AS INT) AS days_before_bin,
       CAST(CASE WHEN hour_diff IS NULL THEN len(eh) ELSE len(list_filter(eh, lambda x: x <= hour_diff)) END AS INT) AS hour_diff_bin
FROM transactions, e
