-- Vocabulary index of each scoring row's categories; unseen and NULL give k.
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
SELECT s.txn_id,
       CAST(coalesce(vm.idx, k.km) AS DOUBLE) AS merchant_idx,
       CAST(coalesce(vc.idx, k.kc) AS DOUBLE) AS channel_idx
FROM txn_to_score s CROSS JOIN k
LEFT JOIN vocab vm ON vm.column_name = 'merchant' AND vm.value = s.merchant
LEFT JOIN vocab vc ON vc.column_name = 'channel' AND vc.value = s.channel
