-- f1_imp, the k one-hot slots of f2 (unseen and NULL as zeros), f3_imp.
WITH g AS (
    SELECT f2 AS value, count(*) AS rows FROM feature_rows WHERE f2 IS NOT NULL GROUP BY f2
), vocab AS (
    SELECT value, row_number() OVER (ORDER BY rows DESC, value ASC) - 1 AS idx FROM g
), k AS (SELECT count(*) AS k FROM vocab),
m AS (
    SELECT CAST(sum(CAST(CASE WHEN f1 IS NOT NULL AND NOT isnan(f1) THEN f1 END AS DECIMAL(38,10))) AS DOUBLE) / count(CASE WHEN f1 IS NOT NULL AND NOT isnan(f1) THEN f1 END) AS m1,
           CAST(sum(CAST(CASE WHEN f3 IS NOT NULL AND NOT isnan(f3) THEN f3 END AS DECIMAL(38,10))) AS DOUBLE) / count(CASE WHEN f3 IS NOT NULL AND NOT isnan(f3) THEN f3 END) AS m3
    FROM feature_rows
), ix AS (
    SELECT r.row_id, coalesce(v.idx, k.k) AS i2, k.k,
           CASE WHEN r.f1 IS NULL OR isnan(r.f1) THEN m.m1 ELSE r.f1 END AS f1_imp,
           CASE WHEN r.f3 IS NULL OR isnan(r.f3) THEN m.m3 ELSE r.f3 END AS f3_imp
    FROM feature_rows r CROSS JOIN k CROSS JOIN m LEFT JOIN vocab v ON v.value = r.f2
)
SELECT row_id,
       list_concat([f1_imp], CAST([CASE WHEN i = i2 THEN 1 ELSE 0 END FOR i IN range(k)] AS DOUBLE[]), [f3_imp]) AS features
FROM ix
