-- Labelled transactions that label cleaning drops, with the reason.
WITH t AS (
    SELECT txn_id, label, regexp_replace(label, '^\s+|\s+$', '', 'g') AS txt FROM txn_history
), r AS (
    SELECT txn_id, label,
           CASE WHEN label IS NULL THEN 'missing'
                WHEN NOT regexp_full_match(txt, '[+-]?[0-9]+(\.[0-9]+)?') THEN 'not a number'
                WHEN trunc(TRY_CAST(txt AS DOUBLE)) NOT IN (0, 1) THEN 'not 0 or 1'
           END AS reason
    FROM t
)
SELECT txn_id, label, reason FROM r WHERE reason IS NOT NULL
