-- One-hot blocks with unknown slots, then amount, age and days with clean-row means.
WITH t AS (
    SELECT merchant, channel, regexp_replace(label, '^\s+|\s+$', '', 'g') AS txt FROM txn_history
), c AS (
    SELECT * FROM t
    WHERE txt IS NOT NULL AND regexp_full_match(txt, '[+-]?[0-9]+(\.[0-9]+)?')
      AND trunc(TRY_CAST(txt AS DOUBLE)) IN (0, 1)
), v AS (
    SELECT 'merchant' AS column_name, merchant AS value FROM c WHERE merchant IS NOT NULL
    UNION ALL
    SELECT 'channel', channel FROM c WHERE channel IS NOT NULL
), g AS (
    SELECT column_name, value, count(*) AS rows FROM v GROUP BY column_name, value
), vocab AS (
    SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value ASC) - 1 AS idx
    FROM g
), k AS (
    SELECT max(CASE WHEN column_name = 'merchant' THEN n END) AS km, max(CASE WHEN column_name = 'channel' THEN n END) AS kc
    FROM (SELECT column_name, count(*) AS n FROM vocab GROUP BY column_name)
)
, means AS (
    SELECT CAST(sum(CAST(CASE WHEN amount IS NOT NULL AND NOT isnan(amount) THEN amount END AS DECIMAL(38,10))) AS DOUBLE) / count(CASE WHEN amount IS NOT NULL AND NOT isnan(amount) THEN amount END) AS ma,
           CAST(sum(CAST(CASE WHEN age IS NOT NULL AND NOT isnan(age) THEN age END AS DECIMAL(38,10))) AS DOUBLE) / count(CASE WHEN age IS NOT NULL AND NOT isnan(age) THEN age END) AS mg,
           CAST(sum(CAST(CASE WHEN days IS NOT NULL AND NOT isnan(days) THEN days END AS DECIMAL(38,10))) AS DOUBLE) / count(CASE WHEN days IS NOT NULL AND NOT isnan(days) THEN days END) AS md
    FROM (SELECT h.amount, h.age, h.days, regexp_replace(h.label, '^\s+|\s+$', '', 'g') AS txt FROM txn_history h)
    WHERE txt IS NOT NULL AND regexp_full_match(txt, '[+-]?[0-9]+(\.[0-9]+)?')
      AND trunc(TRY_CAST(txt AS DOUBLE)) IN (0, 1)
), ix AS (
    SELECT s.txn_id, coalesce(vm.idx, k.km) AS mi, coalesce(vc.idx, k.kc) AS ci, k.km, k.kc,
           CASE WHEN s.amount IS NULL OR isnan(s.amount) THEN means.ma ELSE s.amount END AS a,
           CASE WHEN s.age IS NULL OR isnan(s.age) THEN means.mg ELSE s.age END AS g2,
           CASE WHEN s.days IS NULL OR isnan(s.days) THEN means.md ELSE s.days END AS d
    FROM txn_to_score s CROSS JOIN k CROSS JOIN means
    LEFT JOIN vocab vm ON vm.column_name = 'merchant' AND vm.value = s.merchant
    LEFT JOIN vocab vc ON vc.column_name = 'channel' AND vc.value = s.channel
)
SELECT txn_id,
       list_concat(CAST([CASE WHEN i = mi THEN 1 ELSE 0 END FOR i IN range(km + 1)] AS DOUBLE[]),
                   CAST([CASE WHEN i = ci THEN 1 ELSE 0 END FOR i IN range(kc + 1)] AS DOUBLE[]),
                   [a, g2, d]) AS features
FROM ix
