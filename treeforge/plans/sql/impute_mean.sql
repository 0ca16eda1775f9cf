-- f1, f3 and the integer f4 with NULL and NaN replaced by the untruncated column mean.
WITH m AS (
    SELECT CAST(sum(CAST(CASE WHEN f1 IS NOT NULL AND NOT isnan(f1) THEN f1 END AS DECIMAL(38,10))) AS DOUBLE) / count(CASE WHEN f1 IS NOT NULL AND NOT isnan(f1) THEN f1 END) AS m1,
           CAST(sum(CAST(CASE WHEN f3 IS NOT NULL AND NOT isnan(f3) THEN f3 END AS DECIMAL(38,10))) AS DOUBLE) / count(CASE WHEN f3 IS NOT NULL AND NOT isnan(f3) THEN f3 END) AS m3,
           avg(CAST(f4 AS DOUBLE)) FILTER (WHERE f4 IS NOT NULL) AS m4
    FROM feature_rows
)
SELECT row_id,
       CASE WHEN f1 IS NULL OR isnan(f1) THEN m1 ELSE f1 END AS f1_imp,
       CASE WHEN f3 IS NULL OR isnan(f3) THEN m3 ELSE f3 END AS f3_imp,
       CASE WHEN f4 IS NULL THEN m4 ELSE CAST(f4 AS DOUBLE) END AS f4_imp
FROM feature_rows CROSS JOIN m
