-- Vocabulary of merchant and channel over clean rows: rows desc, ties by binary value order.
WITH t AS (
    SELECT merchant, channel, regexp_replace(label, '^\s+|\s+$', '', 'g') AS txt FROM txn_history
), c AS (
    SELECT merchant, channel FROM t
    WHERE txt IS NOT NULL AND regexp_full_match(txt, '[+-]?[0-9]+(\.[0-9]+)?')
      AND trunc(TRY_CAST(txt AS DOUBLE)) IN (0, 1)
), v AS (
    SELECT 'merchant' AS column_name, merchant AS value FROM c WHERE merchant IS NOT NULL
    UNION ALL
    SELECT 'channel', channel FROM c WHERE channel IS NOT NULL
), g AS (
    SELECT column_name, value, CAST(count(*) AS BIGINT) AS rows FROM v GROUP BY column_name, value
)
SELECT column_name, value, rows,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value ASC) - 1 AS INTEGER) AS idx
FROM g
