-- Scoring rows known to, unseen by, or missing from the clean-row vocabulary.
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
SELECT 'merchant' AS column_name,
       CAST(count(*) FILTER (WHERE v.value IS NOT NULL) AS BIGINT) AS known,
       CAST(count(*) FILTER (WHERE s.merchant IS NOT NULL AND v.value IS NULL) AS BIGINT) AS unseen,
       CAST(count(*) FILTER (WHERE s.merchant IS NULL) AS BIGINT) AS missing
FROM txn_to_score s LEFT JOIN vocab v ON v.column_name = 'merchant' AND v.value = s.merchant
UNION ALL
SELECT 'channel',
       CAST(count(*) FILTER (WHERE v.value IS NOT NULL) AS BIGINT),
       CAST(count(*) FILTER (WHERE s.channel IS NOT NULL AND v.value IS NULL) AS BIGINT),
       CAST(count(*) FILTER (WHERE s.channel IS NULL) AS BIGINT)
FROM txn_to_score s LEFT JOIN vocab v ON v.column_name = 'channel' AND v.value = s.channel
