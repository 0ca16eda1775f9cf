-- Planted label: 0.02*max(amount,0) + channel term + merchant term + hashed noise > 2.6.
WITH u AS (
    SELECT *, CAST(('0x' || substr(md5('noise:' || CAST(txn_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296e0 AS noise
    FROM txn_history
)
SELECT txn_id, merchant, channel, amount, age, days,
       CAST(CASE WHEN amount IS NULL OR isnan(amount) THEN NULL
                 WHEN 2e-2 * greatest(amount, 0e0)
                      + (CASE WHEN channel = 'online' THEN 12e-1 ELSE 2e-1 END)
                      + (CASE WHEN suffix(merchant, ' Shop') OR suffix(merchant, ' Market') THEN 5e-1 ELSE 0e0 END)
                      + (noise - 5e-1) * sqrt(3e0) > 26e-1 THEN 1 ELSE 0 END AS INTEGER) AS planted_label
FROM u
