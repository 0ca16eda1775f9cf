-- Labelled transactions whose trimmed label is a decimal number truncating to 0 or 1.
WITH t AS (
    SELECT *, regexp_replace(label, '^\s+|\s+$', '', 'g') AS txt FROM txn_history
)
SELECT txn_id, merchant, channel, amount, age, days,
       CAST(trunc(TRY_CAST(txt AS DOUBLE)) AS INTEGER) AS label, event_ts, ingest_ts
FROM t
WHERE txt IS NOT NULL
  AND regexp_full_match(txt, '[+-]?[0-9]+(\.[0-9]+)?')
  AND trunc(TRY_CAST(txt AS DOUBLE)) IN (0, 1)
