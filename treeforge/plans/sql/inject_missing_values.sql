-- age blanked where the hashed uniform u('null') is below 0.02.
SELECT txn_id, merchant, channel, amount,
       CASE WHEN CAST(('0x' || substr(md5('null:' || CAST(txn_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296e0 < 2e-2
            THEN NULL ELSE age END AS age,
       days, label
FROM txn_history
