-- Rows per clean class, in class order.
WITH t AS (
    SELECT regexp_replace(label, '^\s+|\s+$', '', 'g') AS txt FROM txn_history
), c AS (
    SELECT CAST(trunc(TRY_CAST(txt AS DOUBLE)) AS INTEGER) AS label FROM t
    WHERE txt IS NOT NULL AND regexp_full_match(txt, '[+-]?[0-9]+(\.[0-9]+)?')
      AND trunc(TRY_CAST(txt AS DOUBLE)) IN (0, 1)
)
SELECT label, CAST(count(*) AS BIGINT) AS rows FROM c GROUP BY label ORDER BY label
