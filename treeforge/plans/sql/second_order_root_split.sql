-- Best first split per feature from a zero margin (g = 0.5 - label, h = 0.25, lambda 1).
WITH m AS (
    SELECT CAST(sum(CAST(CASE WHEN f1 IS NOT NULL AND NOT isnan(f1) THEN f1 END AS DECIMAL(38,10))) AS DOUBLE) / count(CASE WHEN f1 IS NOT NULL AND NOT isnan(f1) THEN f1 END) AS m1,
           CAST(sum(CAST(CASE WHEN f3 IS NOT NULL AND NOT isnan(f3) THEN f3 END AS DECIMAL(38,10))) AS DOUBLE) / count(CASE WHEN f3 IS NOT NULL AND NOT isnan(f3) THEN f3 END) AS m3,
           avg(CAST(f4 AS DOUBLE)) FILTER (WHERE f4 IS NOT NULL) AS m4
    FROM feature_rows
), x AS (
    SELECT CASE WHEN f1 IS NULL OR isnan(f1) THEN m1 ELSE f1 END AS f1_imp,
           CASE WHEN f3 IS NULL OR isnan(f3) THEN m3 ELSE f3 END AS f3_imp,
           CASE WHEN f4 IS NULL THEN m4 ELSE CAST(f4 AS DOUBLE) END AS f4_imp,
           f2, 5e-1 - label AS g, 25e-2 AS h
    FROM feature_rows CROSS JOIN m WHERE label IS NOT NULL
), tot AS (SELECT sum(g) AS tg, sum(h) AS th, count(*) AS tn FROM x),
long AS (
    SELECT 'f1_imp' AS feature, f1_imp AS v, g, h FROM x
    UNION ALL SELECT 'f3_imp', f3_imp, g, h FROM x
    UNION ALL SELECT 'f4_imp', f4_imp, g, h FROM x
), pv AS (SELECT feature, v, sum(g) AS g, sum(h) AS h, count(*) AS n FROM long GROUP BY feature, v),
num AS (
    SELECT feature, v AS cut,
           coalesce(sum(g) OVER w, 0) AS gl, coalesce(sum(h) OVER w, 0) AS hl, coalesce(sum(n) OVER w, 0) AS nl
    FROM pv WINDOW w AS (PARTITION BY feature ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), cats AS (SELECT DISTINCT f2 AS value FROM feature_rows WHERE f2 IS NOT NULL),
cat AS (
    SELECT 'f2=' || c.value AS feature, 1e0 AS cut,
           tot.tg - coalesce(sum(x.g), 0) AS gl, tot.th - coalesce(sum(x.h), 0) AS hl,
           tot.tn - count(x.g) AS nl
    FROM cats c CROSS JOIN tot LEFT JOIN x ON x.f2 = c.value
    GROUP BY c.value, tot.tg, tot.th, tot.tn
), cand AS (
    SELECT feature, cut, gl, hl, nl, tg - gl AS gr, th - hl AS hr, tn - nl AS nr, tg, th
    FROM (SELECT * FROM num UNION ALL SELECT * FROM cat) CROSS JOIN tot
), scored AS (
    SELECT *, 5e-1 * (gl * gl / (hl + 1) + gr * gr / (hr + 1) - tg * tg / (th + 1)) AS gain
    FROM cand WHERE hl >= 1 AND hr >= 1
), best AS (
    SELECT *, row_number() OVER (PARTITION BY feature ORDER BY gain DESC, cut ASC) AS r FROM scored
)
SELECT feature, cut, gain, CAST(nl AS BIGINT) AS left_rows, CAST(nr AS BIGINT) AS right_rows,
       -3e-1 * gl / (hl + 1) AS left_value, -3e-1 * gr / (hr + 1) AS right_value
FROM best WHERE r = 1
