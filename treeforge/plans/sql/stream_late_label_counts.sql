-- Clean labels per event day: late ones arrived after the first row of an hour past the day's end or later.
WITH t AS (
    SELECT event_ts, ingest_ts, regexp_replace(label, '^\s+|\s+$', '', 'g') AS txt FROM txn_history
), clean AS (
    SELECT CAST(event_ts AS DATE) AS event_day, CAST(trunc(TRY_CAST(txt AS DOUBLE)) AS INTEGER) AS label, ingest_ts
    FROM t
    WHERE regexp_full_match(txt, '[+-]?[0-9]+(\.[0-9]+)?') AND trunc(TRY_CAST(txt AS DOUBLE)) IN (0, 1)
), closed AS (
    SELECT d.event_day, min(t.ingest_ts) AS closed_ts
    FROM (SELECT DISTINCT event_day FROM clean) d
    LEFT JOIN t ON t.event_ts >= d.event_day + INTERVAL 25 HOUR
    GROUP BY d.event_day
)
SELECT event_day, label, count(*) FILTER (closed_ts IS NULL OR ingest_ts <= closed_ts) AS on_time_rows,
       count(*) FILTER (ingest_ts > closed_ts) AS late_rows
FROM clean JOIN closed USING (event_day)
GROUP BY event_day, label
