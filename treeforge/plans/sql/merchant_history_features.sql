-- For every transaction, the deliveries that were current at its time, counted one by one.
WITH sent AS (
    SELECT *, regexp_replace(label, '^\s+|\s+$', '', 'g') AS txt
    FROM txn_history
    QUALIFY row_number() OVER (
        PARTITION BY txn_id, ingest_ts
        ORDER BY event_ts DESC, merchant DESC NULLS LAST, channel DESC NULLS LAST, amount DESC NULLS LAST,
            age DESC NULLS LAST, days DESC NULLS LAST, label DESC NULLS LAST, note DESC NULLS LAST) = 1
), versions AS (
    SELECT txn_id, merchant, event_ts, ingest_ts,
           CASE WHEN regexp_full_match(txt, '[+-]?[0-9]+(\.[0-9]+)?') AND trunc(TRY_CAST(txt AS DOUBLE)) IN (0, 1)
                THEN trunc(TRY_CAST(txt AS DOUBLE)) END AS label,
           lead(ingest_ts) OVER (PARTITION BY txn_id ORDER BY ingest_ts) AS replaced_ts
    FROM sent
), asked AS (
    SELECT 'history' AS source, txn_id, merchant, event_ts FROM versions WHERE replaced_ts IS NULL
    UNION ALL
    SELECT 'to_score', txn_id, merchant, event_ts FROM txn_to_score
)
SELECT a.source, a.txn_id, count(v.label) AS known_labels, avg(v.label) AS label_rate
FROM asked a
LEFT JOIN versions v
    ON v.merchant = a.merchant AND v.ingest_ts < a.event_ts
    AND (v.replaced_ts IS NULL OR v.replaced_ts >= a.event_ts)
    AND (a.source = 'to_score' OR v.txn_id <> a.txn_id)
GROUP BY a.source, a.txn_id, a.merchant, a.event_ts
