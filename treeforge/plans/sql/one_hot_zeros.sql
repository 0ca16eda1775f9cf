-- f2 index over all typed rows (NULL gives k) and a one-hot list of width k.
WITH g AS (
    SELECT f2 AS value, count(*) AS rows FROM feature_rows WHERE f2 IS NOT NULL GROUP BY f2
), vocab AS (
    SELECT value, row_number() OVER (ORDER BY rows DESC, value ASC) - 1 AS idx FROM g
), k AS (SELECT count(*) AS k FROM vocab),
ix AS (
    SELECT r.row_id, coalesce(v.idx, k.k) AS i2, k.k FROM feature_rows r CROSS JOIN k
    LEFT JOIN vocab v ON v.value = r.f2
)
SELECT row_id, CAST(i2 AS DOUBLE) AS f2_idx,
       CAST([CASE WHEN i = i2 THEN 1 ELSE 0 END FOR i IN range(k)] AS DOUBLE[]) AS f2_ohe
FROM ix
