SELECT txn_id, merchant, channel, amount, age, days, label, event_ts, ingest_ts, note
FROM txn_history
QUALIFY row_number() OVER (
  PARTITION BY txn_id
  ORDER BY ingest_ts DESC, event_ts DESC, merchant DESC NULLS LAST, channel DESC NULLS LAST, amount DESC NULLS LAST,
    age DESC NULLS LAST, days DESC NULLS LAST, label DESC NULLS LAST, note DESC NULLS LAST) = 1
