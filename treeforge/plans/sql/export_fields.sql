-- Input fields of the exported model: types, categories in index order, replacements.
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
)
SELECT 0 AS position, 'merchant' AS name, 'categorical' AS optype, 'string' AS data_type,
       (SELECT list(value ORDER BY idx) FROM vocab WHERE column_name = 'merchant') AS categories,
       '__unknown' AS missing_value, '__unknown' AS invalid_value
UNION ALL SELECT 1, 'channel', 'categorical', 'string',
       (SELECT list(value ORDER BY idx) FROM vocab WHERE column_name = 'channel'), '__unknown', '__unknown'
UNION ALL SELECT 2, 'amount', 'continuous', 'double', NULL, CAST(ma AS VARCHAR), NULL FROM means
UNION ALL SELECT 3, 'age', 'continuous', 'double', NULL, CAST(mg AS VARCHAR), NULL FROM means
UNION ALL SELECT 4, 'days', 'continuous', 'double', NULL, CAST(md AS VARCHAR), NULL FROM means
UNION ALL SELECT 5, 'label', 'categorical', 'integer', ['0', '1'], NULL, NULL
