-- Mean, used and missing counts of amount, age and days over clean rows.
WITH t AS (
    SELECT amount, age, days, regexp_replace(label, '^\s+|\s+$', '', 'g') AS txt FROM txn_history
), c AS (
    SELECT amount, age, days FROM t
    WHERE txt IS NOT NULL AND regexp_full_match(txt, '[+-]?[0-9]+(\.[0-9]+)?')
      AND trunc(TRY_CAST(txt AS DOUBLE)) IN (0, 1)
)
SELECT 'amount' AS column_name, CAST(sum(CAST(CASE WHEN amount IS NOT NULL AND NOT isnan(amount) THEN amount END AS DECIMAL(38,10))) AS DOUBLE) / count(CASE WHEN amount IS NOT NULL AND NOT isnan(amount) THEN amount END) AS mean,
       CAST(count(*) FILTER (WHERE amount IS NOT NULL AND NOT isnan(amount)) AS BIGINT) AS used,
       CAST(count(*) FILTER (WHERE amount IS NULL OR isnan(amount)) AS BIGINT) AS missing FROM c
UNION ALL
SELECT 'age', CAST(sum(CAST(CASE WHEN age IS NOT NULL AND NOT isnan(age) THEN age END AS DECIMAL(38,10))) AS DOUBLE) / count(CASE WHEN age IS NOT NULL AND NOT isnan(age) THEN age END),
       CAST(count(*) FILTER (WHERE age IS NOT NULL AND NOT isnan(age)) AS BIGINT),
       CAST(count(*) FILTER (WHERE age IS NULL OR isnan(age)) AS BIGINT) FROM c
UNION ALL
SELECT 'days', CAST(sum(CAST(CASE WHEN days IS NOT NULL AND NOT isnan(days) THEN days END AS DECIMAL(38,10))) AS DOUBLE) / count(CASE WHEN days IS NOT NULL AND NOT isnan(days) THEN days END),
       CAST(count(*) FILTER (WHERE days IS NOT NULL AND NOT isnan(days)) AS BIGINT),
       CAST(count(*) FILTER (WHERE days IS NULL OR isnan(days)) AS BIGINT) FROM c
