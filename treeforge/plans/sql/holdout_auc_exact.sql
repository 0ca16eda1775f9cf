-- Exact AUC per run: for each positive, negatives scored lower plus half the ties.
WITH u AS (
    SELECT run_id, label, margin FROM holdout_scores
    WHERE label IN (0, 1) AND margin IS NOT NULL AND NOT isnan(margin)
), c AS (
    SELECT run_id, margin, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos,
           sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS neg
    FROM u GROUP BY run_id, margin
), w AS (
    SELECT run_id, pos, neg,
           coalesce(sum(neg) OVER (PARTITION BY run_id ORDER BY margin
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
    FROM c
), r AS (
    SELECT run_id, sum(pos) AS p, sum(neg) AS n, sum(pos * (below + 0.5e0 * neg)) AS u FROM w GROUP BY run_id
)
SELECT a.run_id, CAST(coalesce(r.p, 0) AS BIGINT) AS positives, CAST(coalesce(r.n, 0) AS BIGINT) AS negatives,
       CASE WHEN r.p > 0 AND r.n > 0 THEN r.u / (CAST(r.p AS DOUBLE) * r.n) END AS auc
FROM (SELECT DISTINCT run_id FROM holdout_scores) a LEFT JOIN r ON r.run_id = a.run_id
